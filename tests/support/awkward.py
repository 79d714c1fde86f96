"""Small tables sampled from edge-case pools to cover ties, duplicates, nulls and boundary values.

All data is synthetic, including the mis-encoded and unparsable amounts and the malformed markup.
The first value of each pool is used for a third of the rows to create skewed keys.
"""

from decimal import Decimal
from random import Random

from shelfstar.schemas import AMOUNT_COLUMNS
from tests.support.rows import (
    make_timestamp,
    render_attribute_table,
    card,
    detail,
    listing,
)

SHOP_URLS = [
    "http://a.example/",
    "https://m.example/1/",
    "https://m.example/é/",
    "/local/",
]
URLS = [
    f"{shop}catalogue/{item}/index.html" for item in "abcdefg" for shop in SHOP_URLS
] + ["", "x"]
TITLES = [
    "Sea",
    "sea",
    "Sea ",
    "",
    "\N{GRINNING FACE}" * 255,
    "\N{FULLWIDTH TILDE}",
    "x" * 256,
]
UPCS = ["a1", None, "", "0000", "a2", "A1", "b4", "c5", "u" * 51]
CATEGORIES = [
    "Poetry",
    None,
    "",
    "Others",
    "poetry",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]
PRODUCT_TYPES = ["Books", None, "", "Maps", "t" * 51]
RAW_PRICES = [
    "£10.00",
    "Â£10.00",
    "£10.01",
    "£20.01",
    "£20.00",
    "£2.37",
    "$0.06",
    "$1.50",
    "$-3.33",
]
RAW_PRICES += [
    "",
    " ",
    "Â",
    "£",
    "€5",
    "5",
    "£1,000.00",
    "£12d",
    "£NaN",
    "£1e999",
    "£1.250e+01",
]
RAW_PRICES += [
    "\xa0Â£ 7 ",
    "£1£2",
    "£.5",
    "£5.",
    "£12.505",
    "£-0",
    "£+3",
    "£1\n",
    "$£4",
]
MONEY_AMOUNTS = [
    Decimal(text)
    for text in "10.00 0.00 -0.01 5.00 4.99 8.00 0.04 2.00 -7.50 12.00".split()
]
MONEY_AMOUNTS += [None, Decimal("99999999.99")]
COUNTS = [3, None, 0, 1, 7, -2, 2**31 - 1]
LOAD_TIMESTAMPS = [
    make_timestamp(days=days) for days in (31, -28, 0, 3, 10, 30, 45, 61, 64)
] + [make_timestamp(microseconds=1)]
DETAIL_IDS = [2**40 + 7 * step for step in range(40)]
HREF_TEMPLATES = ["{}/index.html", "./x/../{}/index.html", "{}/index.html#a", ""]
CARD_DEFECTS = [
    *[{}] * 3,
    {"link": "<h3></h3><a>x</a>"},
    {"price": ""},
    {"rating": ""},
    {"image": ""},
    {"availability": '<p class="availability instock">x</p>'},
    {"image": "<IMG>"},
    {"rating": "<p class='star-rating\tstar-rating'></p>"},
    {"link": "<h3><a>x</a></h3>"},
]
DETAIL_DEFECTS = [
    {},
    {"crumbs": ""},
    {"crumbs": '<ul class="breadcrumb"><li>a<li>b</ul>'},
    {"description": '<b><div id="product_description"></div></b><p>no</p>'},
    {"attributes": ""},
]


class _RandomDataGenerator(Random):
    def pick(self, pool: list):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def rows(self, key: str, ids, **pools: list) -> list[dict]:
        return [
            {key: row_id} | {name: self.pick(pool) for name, pool in pools.items()}
            for row_id in ids
        ]

    def ids(self, count: int) -> list[int]:
        return self.sample(
            [*range(-20, 400), *range(2**41, 2**41 + 10**6, 2500)], count
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    detail_pools = {
        "upc": UPCS,
        "product_description": ["Text", None, "", "two\nlines, 'quoted' "],
        "book_url": URLS,
        "book_thumbnail_url": ["cover.jpg", ""],
    }
    fact_pools = {
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY_AMOUNTS),
        "available_quantity": COUNTS,
        "created_at": LOAD_TIMESTAMPS,
    }
    return {
        "crawl_pages": _generate_fetches(rng),
        "pages": _build_extra_pages(),
        "book_records": _generate_raw_records(rng, detail_pools),
        "raw_books": rng.rows(
            "id",
            rng.ids(400),
            title=TITLES,
            rating=[5, None, 0, 1, 10, -1],
            availability=[True, False, None],
            category=CATEGORIES,
            product_type=PRODUCT_TYPES,
            no_of_reviews=COUNTS,
            **detail_pools,
            **fact_pools,
        ),
        "books_details": rng.rows(
            "id", DETAIL_IDS, title=TITLES, no_of_reviews=COUNTS, **detail_pools
        ),
        "books_fact": rng.rows(
            "id",
            rng.ids(400),
            books_details_id=[*DETAIL_IDS[:35], None, 99],
            category_id=[1, 2, 3, None, 99, 98],
            rating_id=[1, 2, None, 99],
            availability_id=[4, None, 99],
            product_type_id=[1, 2, None, 99],
            **fact_pools,
        ),
        "category_info": _build_lookup_rows(
            "category_name", {1: "Poetry", 2: "", 3: "c" * 101, 50: "Unused"}
        ),
        "rating_info": _build_lookup_rows("rating_value", {1: 5, 2: 0}),
        "availability_info": _build_lookup_rows("availability_status", {4: "In Stock"}),
        "product_type": _build_lookup_rows(
            "product_type_name", {1: "Books", 2: "books"}
        ),
    }


def _build_lookup_rows(column: str, values_by_id: dict) -> list[dict]:
    return [{"id": row_id, column: value} for row_id, value in values_by_id.items()]


def _generate_raw_records(rng: _RandomDataGenerator, detail_pools: dict) -> list[dict]:
    metadata_rows = rng.rows(
        "seq",
        rng.ids(600),
        run_id=[1, 2, 2**35],
        scraped_at=[
            make_timestamp(days=137, minutes=minutes)
            for minutes in range(-200, 200, 10)
        ],
    )
    payloads = rng.rows(
        "seq",
        range(250),
        title=[*TITLES, None],
        rating=["One", "Five", "three", "Zero", "", None],
        availability=["In stock", "In Stock", "Not In stock", "Out of stock", ""],
        category=[*CATEGORIES, "c" * 101],
        product_type=PRODUCT_TYPES,
        available_quantity=COUNTS,
        no_of_reviews=[0, 5],
        **detail_pools,
        **dict.fromkeys(AMOUNT_COLUMNS, [*RAW_PRICES, None]) | {"price": RAW_PRICES},
    )
    boundary_amounts = [
        "£99999999.99",
        "£99999999.995",
        "£-99999999.994",
        "£999999999.99",
        "n/a",
    ]
    for payload, amount in zip(payloads[1:], boundary_amounts, strict=False):
        payload.update(
            dict.fromkeys(AMOUNT_COLUMNS, amount),
            category=amount,
            title="Sea",
            upc="a1",
        )
    payloads_with_duplicates = payloads + [
        rng.pick(payloads) for _ in metadata_rows[len(payloads) :]
    ]
    return [
        payload | metadata
        for payload, metadata in zip(
            payloads_with_duplicates, metadata_rows, strict=True
        )
    ]


def _generate_fetches(rng: _RandomDataGenerator) -> list[dict]:
    def generate_card() -> str:
        href = rng.pick(HREF_TEMPLATES).format(rng.pick(list("abcdefgh")))
        return card(href, **rng.pick(CARD_DEFECTS))

    def generate_listing_page() -> str:
        cards = [generate_card() for _ in range(rng.pick([8, 8, 8, 3, 3, 5, 0]))]
        return f"<!--{card('a')}-->" + listing(*cards, last=rng.random() < 0.15)

    def generate_detail_page() -> str | None:
        edge_case_cells = [
            *(("UPC", "first"), ("upc", ""), (" UPC ", "last"), ("", "")),
            ("Availability", rng.pick(["(007)", "none", "9999999999 left"])),
            ("Number of reviews", rng.pick(["+4", "3.0", "-2", "2147483648"])),
        ]
        defects = [
            *DETAIL_DEFECTS,
            {"attributes": render_attribute_table(*edge_case_cells)},
            {
                "attributes": render_attribute_table(
                    *edge_case_cells, more="<tr><th>Tax</th></tr>"
                )
            },
        ]
        links = f'<a href="../{rng.choice("abcdefg")}/index.html#top">see</a><a href="">here</a>'
        if rng.random() < 0.05:
            return None
        return detail(rng.pick(["u", "v"]), **rng.pick(defects)) + links

    pages = [(url, generate_detail_page) for url in URLS]
    pages += [
        (f"{shop}catalogue/page-{n}.html", generate_listing_page)
        for shop in SHOP_URLS
        for n in (1, 2, 3, 5, "04")
    ]
    requests = [
        (run_id, *page)
        for run_id in (1, 2, 7)
        for page in pages
        for _ in range(rng.pick([1, 1, 2, 3, 0]))
    ]
    rows = [
        {
            "fetch_id": fetch_id,
            "run_id": run_id,
            "url": url,
            "status": rng.pick([200, 200, 200, 200, 404, 429]),
            "html": generate_html(),
            "fetched_at": make_timestamp(
                seconds=150 * rng.randrange(40), microseconds=rng.pick([0, 1])
            ),
        }
        for fetch_id, (run_id, url, generate_html) in zip(
            rng.ids(len(requests)), requests, strict=True
        )
    ]
    unavailable_shop_fetch = rows[0] | {
        "fetch_id": 10**6,
        "url": "http://down.example/catalogue/page-1.html",
        "status": 503,
    }
    return [*rows, unavailable_shop_fetch, *rng.sample(rows, 20)]


def _build_extra_pages() -> list[dict]:
    nav_html = '<nav><li><a href="../a">1</a><li><a>2</a><li><a href="">3</a><a href="../a"></a></nav>'
    bodies = [
        None,
        "",
        nav_html,
        "<h1>A</h1><div><p>no</p></div><p>yes<p>on",
        "<div class='x ad'>&lt;<h1",
    ]
    pages = [(url, html) for url in ("http://n.example/x/y?q", None) for html in bodies]
    return [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]
