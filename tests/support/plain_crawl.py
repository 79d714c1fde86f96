"""Pure-Python reference implementation of the crawl jobs, used to verify the Spark results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count
from urllib.parse import urldefrag, urljoin

from tests.support.plain_html import Element, parse_html, text_of, has_class

ATTRIBUTE_HEADERS = {
    "upc": "UPC",
    "product_type": "Product Type",
    "price_excl_tax": "Price (excl. tax)",
    "price_incl_tax": "Price (incl. tax)",
    "tax": "Tax",
    "available_quantity": "Availability",
    "no_of_reviews": "Number of reviews",
}
_LISTING_URL_PATTERN = re.compile(
    r"(.*)catalogue/page-([1-9][0-9]{0,8})\.html", re.DOTALL
)


def _parse_int32(match: re.Match | None) -> int | None:
    return int(match[0]) if match and -(2**31) <= int(match[0]) < 2**31 else None


def _parse_card(article: Element, url: str) -> dict:
    heading = article.first("h3")
    parts = {
        "link": heading and heading.first("a"),
        "price": article.first("p", has_class("price_color")),
        "rating": article.first("p", has_class("star-rating")),
        "availability": article.first(
            "p", lambda p: p.classes == ["instock", "availability"]
        ),
        "image": article.first("img"),
    }
    link_attrs, image_attrs, rating_attrs = (
        getattr(parts[name], "attributes", {}) for name in ("link", "image", "rating")
    )
    rating_classes = [
        token
        for token in rating_attrs.get("class", "").split()
        if token != "star-rating"
    ]
    return {
        "title": link_attrs.get("title"),
        "href": link_attrs.get("href"),
        "src": image_attrs.get("src"),
        "price": text_of(parts["price"]),
        "classes": rating_attrs.get("class"),
        "rating": rating_classes[0] if rating_classes else None,
        "availability": text_of(parts["availability"]),
        "book_url": urljoin(url, link_attrs.get("href")),
        "book_thumbnail_url": urljoin(url, image_attrs.get("src")),
        "defect": next(
            (f"no_{name}" for name, part in parts.items() if not part), None
        ),
    }


def _parse_detail_page(page: Element) -> dict:
    breadcrumb = page.first("ul", has_class("breadcrumb"))
    breadcrumb_items = breadcrumb.all("li") if breadcrumb else []
    description_header = page.first(
        "div", lambda div: div.attributes.get("id") == "product_description"
    )
    table = page.first(
        "table", lambda element: element.classes == ["table", "table-striped"]
    )
    rows = table.all("tr") if table else []
    cells = [(text_of(row.first("th")), text_of(row.first("td"))) for row in rows]
    attributes = dict(pair for pair in cells if None not in pair)
    fields = {
        name: attributes.get(header) for name, header in ATTRIBUTE_HEADERS.items()
    }
    fields |= {
        "category": text_of(breadcrumb_items[2]) if len(breadcrumb_items) > 2 else None,
        "product_description": text_of(
            description_header and description_header.next_sibling("p")
        ),
        "available_quantity": _parse_int32(
            re.search("[0-9]+", fields["available_quantity"] or "")
        ),
        "no_of_reviews": _parse_int32(
            re.fullmatch("[+-]?[0-9]+", fields["no_of_reviews"] or "")
        )
        or 0,
    }
    table_defect = "bad_table_row" if any(None in pair for pair in cells) else None
    return {
        "fields": fields,
        "attributes": attributes,
        "defect": table_defect if breadcrumb else "no_breadcrumb",
    }


class ReferenceCrawl:
    """Compute the expected rows of each crawl job, one method per job, possibly with extra columns."""

    def __init__(self, fetches: list[dict]):
        fetches = sorted(fetches, key=lambda row: row["fetch_id"])
        self.statuses = {(row["run_id"], row["url"]): row["status"] for row in fetches}
        self.failed = {
            (row["run_id"], row["url"]) for row in fetches if row["status"] != 200
        }
        self.html = {
            (row["run_id"], row["url"]): row["html"] or ""
            for row in fetches
            if row["status"] == 200
        }
        self.pages = {key: parse_html(html) for key, html in sorted(self.html.items())}
        self.details = {
            key: _parse_detail_page(page)
            for key, page in self.pages.items()
            if not _LISTING_URL_PATTERN.fullmatch(key[1])
        }

    def cards(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "shop": url_match[1],
                "page_no": int(url_match[2]),
                "position": position,
            }
            | _parse_card(article, url)
            for (run_id, url), page in self.pages.items()
            if (url_match := _LISTING_URL_PATTERN.fullmatch(url))
            for position, article in enumerate(
                page.all("article", has_class("product_pod")), 1
            )
        ]

    def sound_cards(self) -> list[dict]:
        return [card for card in self.cards() if not card["defect"]]

    def cutoffs(self) -> list[dict]:
        listing_counts = Counter()
        for run_id, url in self.statuses:
            if url_match := _LISTING_URL_PATTERN.fullmatch(url):
                listing_counts[run_id, url_match[1]] += (run_id, url) in self.pages
        rows = [
            {"run_id": run_id, "shop": shop} | self._walk(run_id, shop)
            for run_id, shop in listing_counts
        ]
        return [
            row
            | {
                "pages_beyond": listing_counts[row["run_id"], row["shop"]]
                - row["pages_walked"]
            }
            for row in rows
        ]

    def _walk(self, run_id: int, shop: str) -> dict:
        card_count = 0
        for page_no in count(1):
            page = self.pages.get((run_id, f"{shop}catalogue/page-{page_no}.html"))
            articles = page and page.all("article", has_class("product_pod"))
            if not articles:
                return {
                    "stop_reason": "empty" if page else "failed",
                    "pages_walked": page_no - 1,
                    "cards": card_count,
                }
            card_count += len(articles)
            if not page.first("li", has_class("next")):
                return {
                    "stop_reason": "last",
                    "pages_walked": page_no,
                    "cards": card_count,
                }

    def walked_listings(self) -> list[dict]:
        return [
            row
            | {"page_no": page_no, "url": f"{row['shop']}catalogue/page-{page_no}.html"}
            for row in self.cutoffs()
            for page_no in range(1, row["pages_walked"] + 1)
        ]

    def _outcomes(self, paginated: bool) -> list[dict]:
        page_cutoffs = {
            (row["run_id"], row["shop"]): row["pages_walked"] for row in self.cutoffs()
        }
        rows = []
        for card in self.cards():
            if (
                paginated
                and card["page_no"] > page_cutoffs[card["run_id"], card["shop"]]
            ):
                continue
            key = (card["run_id"], None if card["defect"] else card["book_url"])
            page = self.details.get(key, {"fields": {}, "defect": "no_detail_page"})
            reason = card["defect"] or page["defect"]
            outcome = {
                "reason": reason,
                "book_url": key[1],
                "last_status": self.statuses.get(key),
            }
            rows.append(card | page["fields"] | outcome)
        return rows

    def records(self) -> list[dict]:
        rows = [row for row in self._outcomes(paginated=True) if not row["reason"]]
        rows.sort(
            key=lambda row: (
                row["run_id"],
                row["shop"],
                row["page_no"],
                row["position"],
            )
        )
        return [row | {"seq": seq} for seq, row in enumerate(rows, 1)]

    def unpaginated_records(self) -> list[dict]:
        return [row for row in self._outcomes(paginated=False) if not row["reason"]]

    def rejects(self) -> list[dict]:
        return [row for row in self._outcomes(paginated=True) if row["reason"]]

    def detail_pages(self) -> list[dict]:
        return [
            {"run_id": run_id, "url": url} | page | page["fields"]
            for (run_id, url), page in self.details.items()
        ]

    def sound_detail_pages(self) -> list[dict]:
        return [page for page in self.detail_pages() if not page["defect"]]

    def attributes(self) -> list[dict]:
        return [
            page | {"header": header, "value": value}
            for page in self.detail_pages()
            for header, value in page["attributes"].items()
        ]

    def attribute_columns(self) -> list[dict]:
        return [
            page
            | {
                name: page["attributes"].get(header)
                for name, header in ATTRIBUTE_HEADERS.items()
            }
            for page in self.detail_pages()
        ]

    def quantities(self) -> list[dict]:
        return [
            page | {"printed": page["attributes"].get("Availability")}
            for page in self.detail_pages()
        ]

    def review_counts(self) -> list[dict]:
        pages = self.detail_pages()
        return [
            page | {"printed": page["attributes"].get("Number of reviews")}
            for page in pages
        ]

    def recrawl_changes(self) -> list[dict]:
        rows, last_run_by_url = [], {}
        for (run_id, url), page in self.details.items():
            previous_key = (last_run_by_url.get(url), url)
            changed_fields = []
            if previous_key not in self.details:
                change_type = "new"
            elif self.html[previous_key] == self.html[run_id, url]:
                change_type = "identical"
            elif page["defect"] or self.details[previous_key]["defect"]:
                change_type = "broken"
            else:
                changed_fields = sorted(
                    dict(
                        page["fields"].items()
                        - self.details[previous_key]["fields"].items()
                    )
                )
                change_type = "fields" if changed_fields else "markup_only"
            diff = {
                "previous_run_id": previous_key[0],
                "change": change_type,
                "changed_fields": changed_fields,
            }
            rows.append({"run_id": run_id, "url": url} | diff)
            last_run_by_url[url] = run_id
        return rows

    def drift(self) -> list[dict]:
        attributes_by_shop_run = defaultdict(list)
        previous_shares = {}
        rows = []
        for (run_id, url), page in self.details.items():
            attributes_by_shop_run[url.split("catalogue/")[0], run_id].append(
                page["attributes"]
            )
        for (shop, run_id), pages in attributes_by_shop_run.items():
            for header in ATTRIBUTE_HEADERS.values():
                header_count = sum(header in attributes for attributes in pages)
                share = Fraction(header_count, len(pages))
                previous_share = previous_shares.get((shop, header))
                previous_shares[shop, header] = share
                rows.append(
                    {
                        "shop": shop,
                        "run_id": run_id,
                        "header": header,
                        "pages": len(pages),
                        "found": header_count,
                        "share": float(share),
                        "previous_share": (
                            None if previous_share is None else float(previous_share)
                        ),
                        "drifted": previous_share is not None
                        and share < previous_share / 2,
                    }
                )
        return rows

    def errors(self) -> list[dict]:
        totals = defaultdict(Counter)
        for key in self.statuses:
            is_missing = key not in self.pages
            is_listing = bool(_LISTING_URL_PATTERN.fullmatch(key[1]))
            attributes = self.details[key]["attributes"] if key in self.details else {}
            quantity = _parse_int32(
                re.search("[0-9]+", attributes.get("Availability", "0"))
            )
            review_count = _parse_int32(
                re.fullmatch("[+-]?[0-9]+", attributes.get("Number of reviews", "0"))
            )
            flags = {
                "urls": True,
                "lost_listings": is_missing and is_listing,
                "lost_detail_pages": is_missing and not is_listing,
                "loaded_despite_failures": not is_missing and key in self.failed,
                "unreadable_quantities": quantity is None,
                "unreadable_review_counts": review_count is None,
            }
            for metric, flag in flags.items():
                totals[key[0], key[1].split("catalogue/")[0]][metric] += flag
        return [
            {"run_id": run_id, "shop": shop, **counts}
            for (run_id, shop), counts in totals.items()
        ]

    def click_depths(self) -> list[dict]:
        links = {}
        for (run_id, url), page in self.pages.items():
            hrefs = [
                a.attributes["href"] for a in page.all("a") if "href" in a.attributes
            ]
            targets = {(run_id, urldefrag(urljoin(url, href)).url) for href in hrefs}
            links[run_id, url] = (targets & self.pages.keys()) - {(run_id, url)}
        queue = [key for key in self.pages if key[1].endswith("catalogue/page-1.html")]
        depths = dict.fromkeys(queue, 0)
        for key in queue:
            for target in links[key] - depths.keys():
                depths[target] = depths[key] + 1
                queue.append(target)
        inbound_counts = Counter(
            target for targets in links.values() for target in targets
        )
        return [
            {
                "run_id": key[0],
                "url": key[1],
                "depth": depths.get(key),
                "inbound": inbound_counts[key],
            }
            for key in self.pages
        ]
