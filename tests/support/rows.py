"""Builders for input rows and HTML pages. All shops, products and pages are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstar.schemas import TABLES

SHOP_URL = "http://shop.example/"
CATALOGUE_URL = f"{SHOP_URL}catalogue/"


def make_timestamp(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-05-01 00:00 UTC."""
    return datetime(2024, 5, 1, tzinfo=UTC) + timedelta(**offset)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, TABLES[name]), TABLES[name])


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path; omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_raw_record(seq: int, **changes) -> dict:
    """Build a valid raw record, with optional field overrides."""
    return {
        "seq": seq,
        "run_id": 1,
        "scraped_at": make_timestamp(minutes=seq),
        "title": f"Title {seq}",
        "price": "£12.00",
        "rating": "One",
        "availability": "In stock",
        "category": "Poetry",
        "book_url": f"{CATALOGUE_URL}item/index.html",
        "book_thumbnail_url": f"{SHOP_URL}cover.jpg",
        "upc": "code",
        "price_excl_tax": "£10.00",
        "price_incl_tax": "£12.00",
        "tax": "£2.00",
        "no_of_reviews": 0,
    } | changes


def staged(row_id: int, **changes) -> dict:
    """Build a staging row, with optional field overrides."""
    return {
        "id": row_id,
        "title": f"Title {row_id}",
        "rating": 3,
        "availability": True,
        "category": "Poetry",
        "book_url": f"{CATALOGUE_URL}item_{row_id}/index.html",
        "upc": f"code{row_id}",
        "product_type": "Books",
        "created_at": make_timestamp(),
    } | changes


def make_fetch(fetch_id: int, path: str, html: str | None, **changes) -> dict:
    """Build a successful fetch row for a path relative to the catalogue URL."""
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "url": CATALOGUE_URL + path,
        "status": 200,
        "html": html,
        "fetched_at": make_timestamp(seconds=fetch_id),
    } | changes


def card(href: str, **overrides: str) -> str:
    """Render a product card as HTML, optionally overriding any of its five parts."""
    defaults = {
        "image": '<img src="../media/cover.jpg">',
        "rating": '<p class="star-rating Three"></p>',
        "link": f'<h3><a href="{href}" title="Nuts &amp; bolts">Nuts ...</a></h3>',
        "price": '<p class="price_color">Â£12.50</p>',
        "availability": '<p class="instock availability"><i></i>\n  In stock\n</p>',
    }
    return f'<article class="product_pod">{"".join((defaults | overrides).values())}</article>'


def listing(*cards: str, last: bool = False) -> str:
    """Render a listing page as HTML."""
    pager = (
        "" if last else '<ul><li class="next"><a href="page-2.html">next</a></li></ul>'
    )
    return f"<section>{''.join(cards)}</section>{pager}"


def detail(upc: str = "U17", **overrides: str) -> str:
    """Render a detail page as HTML, optionally overriding any of its three parts."""
    cells = {
        "UPC": upc,
        "Product Type": "Books",
        "Price (excl. tax)": "£12.00",
        "Price (incl. tax)": "£12.50",
        "Tax": "£0.50",
        "Availability": "In stock (11 available)",
        "Number of reviews": "n/a",
    }
    defaults = {
        "crumbs": '<ul class="breadcrumb"><li>Home</li><li>All</li><li> <a>Tools</a> </li></ul>',
        "description": '<div id="product_description"><h2>About</h2></div><p>A box of parts.</p>',
        "attributes": render_attribute_table(*cells.items()),
    }
    return "".join((defaults | overrides).values())


def render_attribute_table(*cells: tuple[str, str], more: str = "") -> str:
    """Render (header, value) pairs as an HTML attribute table."""
    rows_html = "".join(
        f"<tr><th>{header}</th><td>{value}</td></tr>" for header, value in cells
    )
    return f'<table class="table table-striped">{rows_html}{more}</table>'
