"""HTML selectors and extraction rules for the shops' listing and detail pages."""

from shelfstar.operators.markup import (
    PRESENT,
    Tag,
    attribute,
    find_all,
    fields,
    first,
    next_sibling,
)

# A listing URL is the shop's base URL followed by this suffix, which captures the page number.
LISTING_ENDING = r"catalogue/page-([1-9][0-9]{0,8})\.html\z"

# Extraction rules for listing pages and their product cards.
RATING_MARKER = "star-rating"
CARD = Tag("article", "product_pod")
CARD_LINK = fields(title=attribute("title"), href=attribute("href"))
CARD_PARTS = fields(
    link=first(Tag("h3"), first(Tag("a"), CARD_LINK)),
    price=first(Tag("p", "price_color")),
    rating=first(Tag("p", RATING_MARKER), attribute("class")),
    availability=first(Tag("p", "instock availability")),
    image=first(Tag("img"), fields(src=attribute("src"))),
)
HAS_NEXT = first(Tag("li", "next"), PRESENT)

LISTING = fields(cards=find_all(CARD, CARD_PARTS), has_next=HAS_NEXT)
LISTING_OUTLINE = fields(cards=find_all(CARD, PRESENT), has_next=HAS_NEXT)

# Extraction rules for detail pages.
CATEGORY_CRUMB = 3
DETAIL = fields(
    breadcrumb=first(Tag("ul", "breadcrumb"), find_all(Tag("li"))),
    description=first(Tag("div", id="product_description"), next_sibling(Tag("p"))),
    table_rows=first(
        Tag("table", "table table-striped"),
        find_all(Tag("tr"), fields(header=first(Tag("th")), value=first(Tag("td")))),
    ),
)

# Maps each record field to its header in the attribute table.
ATTRIBUTE_HEADERS = {
    "upc": "UPC",
    "product_type": "Product Type",
    "price_excl_tax": "Price (excl. tax)",
    "price_incl_tax": "Price (incl. tax)",
    "tax": "Tax",
    "available_quantity": "Availability",
    "no_of_reviews": "Number of reviews",
}

ALL_LINKS = find_all(Tag("a"), attribute("href"))
