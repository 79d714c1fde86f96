"""A minimal element tree built on `html.parser`, used as a reference for the page scanner."""

from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}


class Element:
    def __init__(self, name: str, attributes: dict, parent: "Element | None"):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.children = []
        self.classes = attributes.get("class", "").split()

    def all(self, name: str, predicate=lambda element: True) -> list["Element"]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (
                    child.name == name and predicate(child)
                ) + child.all(name, predicate)
        return matches

    def first(self, name: str, predicate=lambda element: True) -> "Element | None":
        return next(iter(self.all(name, predicate)), None)

    def next_sibling(self, name: str) -> "Element | None":
        following_siblings = self.parent.children[
            self.parent.children.index(self) + 1 :
        ]
        return next(
            (
                node
                for node in following_siblings
                if getattr(node, "name", None) == name
            ),
            None,
        )

    def __str__(self) -> str:
        return "".join(map(str, self.children))


def has_class(class_name: str):
    return lambda element: class_name in element.classes


def text_of(element: Element | None) -> str | None:
    return element and str(element).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.children.append(element)
        if tag not in VOID:
            self.current = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        element = self.current
        while element and element.name != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
