"""Table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AMOUNT_COLUMNS = ("price", "price_excl_tax", "price_incl_tax", "tax")
MEASURE_COLUMNS = (*AMOUNT_COLUMNS, "available_quantity")
PRODUCT_KEY = ("title", "upc")
DESCRIPTIVE_COLUMNS = (
    "product_description",
    "book_url",
    "book_thumbnail_url",
    "no_of_reviews",
)

_RAW_TYPES = {
    "title": TEXT,
    "price": TEXT,
    "rating": TEXT,
    "availability": TEXT,
    "category": TEXT,
    "book_url": TEXT,
    "book_thumbnail_url": TEXT,
    "product_description": TEXT,
    "upc": TEXT,
    "product_type": TEXT,
    "price_excl_tax": TEXT,
    "price_incl_tax": TEXT,
    "tax": TEXT,
    "available_quantity": INT,
    "no_of_reviews": INT,
}
_CLEANED_TYPES = (
    _RAW_TYPES
    | dict.fromkeys(AMOUNT_COLUMNS, DOUBLE)
    | {"rating": INT, "availability": BOOLEAN}
)
_STAGED_TYPES = _CLEANED_TYPES | dict.fromkeys(AMOUNT_COLUMNS, MONEY)

RECORD_FIELDS = tuple(_RAW_TYPES)
RAW_RECORD_SCHEMA = build_schema(**_RAW_TYPES)
CLEANED_RUN_RECORD_SCHEMA = build_schema(seq=LONG, run_id=LONG, **_CLEANED_TYPES)
REJECTED_RECORD_SCHEMA = build_schema(seq=LONG, **_CLEANED_TYPES, reason=TEXT)
QUARANTINE_SCHEMA = build_schema(
    seq=LONG, **_CLEANED_TYPES, reason=TEXT, created_at=TIMESTAMP
)
STAGED_RECORD_SCHEMA = build_schema(seq=LONG, **_STAGED_TYPES)

# Maximum string length in code points, by column name. Applies to every stored table.
MAX_LENGTHS = {
    "title": 255,
    "category": 100,
    "category_name": 100,
    "upc": 50,
    "product_type": 50,
    "product_type_name": 50,
    "availability_status": 50,
}

TABLES = {
    "crawl_pages": build_schema(
        fetch_id=LONG,
        run_id=LONG,
        url=TEXT,
        status=INT,
        html=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "pages": build_schema(page_id=LONG, url=TEXT, html=TEXT),
    "book_records": build_schema(
        seq=LONG, run_id=LONG, scraped_at=TIMESTAMP, **_RAW_TYPES
    ),
    "record_lines": build_schema(line_id=LONG, file_name=TEXT, line=TEXT),
    "raw_books": build_schema(id=LONG, **_STAGED_TYPES, created_at=TIMESTAMP),
    "books_details": build_schema(
        id=LONG,
        **{name: _STAGED_TYPES[name] for name in (*PRODUCT_KEY, *DESCRIPTIVE_COLUMNS)},
    ),
    "category_info": build_schema(id=LONG, category_name=TEXT),
    "rating_info": build_schema(id=LONG, rating_value=INT),
    "availability_info": build_schema(id=LONG, availability_status=TEXT),
    "product_type": build_schema(id=LONG, product_type_name=TEXT),
    "books_fact": build_schema(
        id=LONG,
        books_details_id=LONG,
        **{name: _STAGED_TYPES[name] for name in MEASURE_COLUMNS},
        category_id=LONG,
        rating_id=LONG,
        availability_id=LONG,
        product_type_id=LONG,
        created_at=TIMESTAMP,
    ),
}
