"""DuckDB reference queries used to test star schema loads, maintenance and audits."""

from shelfstar.plans.cleaning.sql import NORMALIZE_PRICES, render_per_amount
from shelfstar.plans.staging.sql import LOAD_TIME, RESUME_STAGING_LOAD
from shelfstar.plans.warehouse import star

MEASURES = "price, price_excl_tax, price_incl_tax, tax, available_quantity"
VALUES = "category_name, rating_value, availability_status, product_type_name"
_DESCRIPTIVE = "product_description, book_url, book_thumbnail_url, no_of_reviews"

STAGED = """(
    SELECT *, id AS staging_id, category AS category_name, rating AS rating_value,
           if(availability, 'In Stock', 'Out of Stock') AS availability_status,
           product_type AS product_type_name
    FROM raw_books
)"""


def _union_per_dimension(dimensions: tuple[star.Dimension, ...], template: str) -> str:
    return " UNION ALL ".join(
        template.format(**vars(dimension)) for dimension in dimensions
    )


def _extended_lookup_sql(lookup: star.Dimension) -> str:
    table, value = lookup.table, lookup.value
    return f"""
    SELECT id, {value} FROM {table}
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY {value}),
           {value}
    FROM (SELECT {value} FROM {STAGED} WHERE {value} IS NOT NULL EXCEPT SELECT {value} FROM {table})
    """


def _next_id_sql(table: str, order: str = "id") -> str:
    return f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY {order})"


def _merged_facts_sql(details_source: str, oldest_first: str) -> str:
    return f"""
    SELECT staging_id, d.title, d.upc, d.book_url AS detail_url, {MEASURES}, {VALUES}
    FROM {STAGED} s
    LEFT JOIN (
        SELECT title, upc, book_url FROM {details_source}
        QUALIFY row_number() OVER (PARTITION BY title, upc ORDER BY {oldest_first}) = 1
    ) d ON d.title = s.title AND d.upc = s.upc
    """


FACTS_OF_PLAIN_LOAD_WITHOUT_IDS = f"""
SELECT d.title, d.upc, d.book_url, d.no_of_reviews, {MEASURES}, {VALUES}, {LOAD_TIME} AS created_at
FROM {STAGED} s
LEFT JOIN (SELECT title, upc, book_url, no_of_reviews FROM raw_books) d
       ON d.title = s.title AND d.upc = s.upc
"""

_LOOKUP_GROWTH = " UNION ALL ".join(
    f"SELECT '{lookup.table}', (SELECT count(*) FROM {lookup.table}), count(*), NULL "
    f"FROM ({_extended_lookup_sql(lookup)})"
    for lookup in star.LOOKUPS
)

APPEND_WAREHOUSE = f"""
WITH details AS (
    SELECT title, upc FROM books_details UNION ALL SELECT title, upc FROM raw_books
), facts AS (
    SELECT price FROM books_fact
    UNION ALL SELECT price FROM raw_books LEFT JOIN details USING (title, upc)
), growth (table_name, rows_before, rows_after, price_sum) AS (
    SELECT 'books_fact', (SELECT count(*) FROM books_fact), count(*), coalesce(sum(price), 0)
    FROM facts
    UNION ALL
    SELECT 'books_details', (SELECT count(*) FROM books_details), count(*), NULL FROM details
    UNION ALL {_LOOKUP_GROWTH}
)
SELECT table_name, rows_before, rows_after, rows_after AS distinct_ids, price_sum FROM growth
"""

MERGE_WAREHOUSE = _merged_facts_sql(
    "(SELECT *, 0 AS age FROM books_details UNION ALL BY NAME SELECT *, 1 AS age FROM raw_books)",
    oldest_first="age, id",
)

RESUME_WAREHOUSE_LOAD = _merged_facts_sql(
    "raw_books", oldest_first="created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00', id"
)

LOAD_DATABASE = f"""
WITH raw_books AS ({RESUME_STAGING_LOAD})
SELECT staging_id, book_url, created_at AS staged_at, f.* EXCLUDE (staging_id)
FROM ({_merged_facts_sql("raw_books", oldest_first="id")}) f JOIN raw_books ON id = staging_id
"""

WITHDRAW_LOAD = """
WITH facts AS (
    SELECT id, books_details_id,
           if(created_at >= TIMESTAMPTZ '2024-04-08 00:00:00+00'
              AND created_at < TIMESTAMPTZ '2024-04-15 00:00:00+00', 'archive', 'star') AS place
    FROM books_fact
)
SELECT 'books_fact' AS table_name, id, place FROM facts
UNION ALL
SELECT 'books_details', d.id, if(bool_and(place = 'archive'), 'archive', 'star')
FROM books_details d LEFT JOIN facts ON books_details_id = d.id
GROUP BY d.id
"""

MERGE_LOOKUP_DIMENSIONS = " UNION ALL ".join(
    f"SELECT '{lookup.table}' AS dimension, {lookup.value}::VARCHAR AS value, o.id AS old_id, n.id "
    f"FROM ({_extended_lookup_sql(lookup)}) n LEFT JOIN {lookup.table} o USING ({lookup.value})"
    for lookup in star.LOOKUPS
)

UPSERT_BOOK_DETAILS = f"""
WITH sources AS (
    SELECT id, title, upc, struct_pack({_DESCRIPTIVE}) AS content
    FROM (
        SELECT * FROM raw_books
        QUALIFY row_number() OVER (PARTITION BY title, upc ORDER BY created_at DESC, id DESC) = 1
    )
)
SELECT coalesce(d.id, {_next_id_sql("books_details", "d.id NULLS FIRST, s.id")}) AS id,
       d.id AS old_id, coalesce(d.title, s.title) AS title,
       coalesce(d.upc, s.upc) AS upc, unnest(coalesce(s.content, d.content)),
       CASE WHEN d.id IS NULL THEN 'inserted'
            WHEN s.id IS NOT NULL AND s.content IS DISTINCT FROM d.content THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT id, title, upc, struct_pack({_DESCRIPTIVE}) AS content FROM books_details) d
FULL JOIN sources s ON s.title = d.title AND s.upc IS NOT DISTINCT FROM d.upc
"""

_COMPARED = (
    f"{MEASURES}, category_id, rating_id, availability_id, product_type_id, created_at"
)

COMPACT_WAREHOUSE = f"""
WITH survivors AS (
    SELECT id AS books_details_id, min(id) OVER (PARTITION BY title, upc) AS survivor_id
    FROM books_details
)
SELECT min(id) AS id, survivor_id AS books_details_id, {_COMPARED}, count(*) AS merged_facts
FROM books_fact JOIN survivors USING (books_details_id)
GROUP BY survivor_id, {_COMPARED}
UNION ALL
SELECT *, 1 FROM books_fact ANTI JOIN survivors USING (books_details_id)
"""


def _constraint_check_sql(
    table: str, column: str, rule: str, broken: str, source: str | None = None
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) FILTER (broken) AS violations, count(*) AS rows_checked
    FROM (SELECT {broken.replace("@", column)} AS broken FROM {source or table})
    """


_SHARED = "count(@) OVER (PARTITION BY @) > 1"
_RECORD_LIMITS = {"title": 255, "category": 100, "upc": 50, "product_type": 50}
_LIMITS = {
    "book_records": _RECORD_LIMITS,
    "raw_books": _RECORD_LIMITS,
    "books_details": {"title": 255, "upc": 50},
    "category_info": {"category_name": 100},
    "availability_info": {"availability_status": 50},
    "product_type": {"product_type_name": 50},
}

CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        *(
            _constraint_check_sql(table, "id", "primary_key", f"@ IS NULL OR {_SHARED}")
            for table in ("raw_books", *star.STAR_TABLES)
        ),
        *(
            _constraint_check_sql(lookup.table, lookup.value, "unique", _SHARED)
            for lookup in star.LOOKUPS
        ),
        *(
            _constraint_check_sql(dim.table, dim.value, "not_null", "@ IS NULL")
            for dim in star.DIMENSIONS
        ),
        *(
            _constraint_check_sql(table, "title", "not_null", "@ IS NULL")
            for table in ("book_records", "raw_books")
        ),
        *(
            _constraint_check_sql(table, column, "max_length", f"length(@) > {limit}")
            for table, limits in _LIMITS.items()
            for column, limit in limits.items()
        ),
        render_per_amount(
            _constraint_check_sql(
                "book_records",
                "@",
                "max_amount",
                "abs(@) >= 99999999.995",
                f"({NORMALIZE_PRICES})",
            ),
            " UNION ALL ",
        ),
    ]
)

CHECK_FOREIGN_KEYS = _union_per_dimension(
    star.DIMENSIONS,
    """
    SELECT '{reference}' AS column_name, count(*) - count({reference}) AS null_facts,
           count(d.id) AS matched_facts, count({reference}) - count(d.id) AS orphan_facts,
           count(DISTINCT {reference}) - count(DISTINCT d.id) AS orphan_ids,
           (SELECT count(*) FROM {table}) - count(DISTINCT d.id) AS unused_members
    FROM books_fact LEFT JOIN {table} d ON d.id = {reference}
    """,
)

DETAIL_KEY_FANOUT = """
SELECT title, upc, count(*) FILTER (staged) AS staging_rows,
       count(*) FILTER (NOT staged) AS stored_details,
       staging_rows * count(*) AS new_facts, new_facts - staging_rows AS excess_facts
FROM (SELECT title, upc, true AS staged FROM raw_books
      UNION ALL SELECT title, upc, false FROM books_details)
WHERE upc IS NOT NULL
GROUP BY title, upc
HAVING excess_facts > 0
"""

EXPORT_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_sent, count(*) AS rows_stored, "
    f"true AS identical FROM {table}"
    for table in star.STAR_TABLES
)

STAR_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, column_name, value
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM {source})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    """
    for table, source in {
        **{dim.table: dim.table for dim in star.DIMENSIONS},
        "books_fact": "(SELECT * REPLACE (epoch_us(created_at) AS created_at) FROM books_fact)",
    }.items()
)

STOCK_LABELS = f"SELECT staging_id, availability_status FROM {STAGED}"

_MEMBERS = (
    "SELECT DISTINCT '{value}' AS column_name, {value}::VARCHAR AS value "
    f"FROM {STAGED} WHERE {{value}} IS NOT NULL"
)

CANDIDATE_MEMBERS = _union_per_dimension(star.LOOKUPS, _MEMBERS)

MISSING_MEMBERS = _union_per_dimension(
    star.LOOKUPS, _MEMBERS + " AND {value} NOT IN (SELECT {value} FROM {table})"
)

RATINGS_IN_ORDER = """
SELECT DISTINCT rating AS rating_value, dense_rank() OVER (ORDER BY rating) AS position
FROM raw_books WHERE rating IS NOT NULL
"""

EXTENDED_CATEGORIES = _extended_lookup_sql(star.CATEGORY)
EXTENDED_RATINGS = _extended_lookup_sql(star.RATING)
EXTENDED_STOCK_LABELS = _extended_lookup_sql(star.AVAILABILITY)
EXTENDED_PRODUCT_TYPES = _extended_lookup_sql(star.PRODUCT_TYPE)

EXTENDED_DETAILS = f"""
SELECT * FROM books_details
UNION ALL
SELECT {_next_id_sql("books_details")}, title, upc, {_DESCRIPTIVE}
FROM raw_books s
WHERE id IN (SELECT min(id) FROM raw_books GROUP BY title, upc)
  AND NOT EXISTS (
      SELECT 1 FROM books_details d WHERE d.title = s.title AND d.upc IS NOT DISTINCT FROM s.upc)
"""

DETAIL_REFERENCES = """
SELECT s.id AS staging_id, d.id AS books_details_id
FROM raw_books s LEFT JOIN books_details d USING (title, upc)
"""

LOOKUP_REFERENCES = f"""
SELECT staging_id, c.id AS category_id, r.id AS rating_id, p.id AS product_type_id
FROM {STAGED}
LEFT JOIN category_info c USING (category_name)
LEFT JOIN rating_info r USING (rating_value)
LEFT JOIN product_type p USING (product_type_name)
"""

STOCK_REFERENCES = f"""
SELECT staging_id, a.id AS availability_id
FROM {STAGED} LEFT JOIN availability_info a USING (availability_status)
"""

PLANNED_FACTS = f"""
SELECT fact_id AS id, d.id AS books_details_id, {MEASURES}, c.id AS category_id, r.id AS rating_id,
       a.id AS availability_id, p.id AS product_type_id, {LOAD_TIME} AS created_at
FROM (SELECT *, {_next_id_sql("books_fact")} AS fact_id FROM {STAGED})
LEFT JOIN (SELECT title, upc, min(id) AS id FROM ({EXTENDED_DETAILS}) GROUP BY ALL) d
    USING (title, upc)
LEFT JOIN ({EXTENDED_CATEGORIES}) c USING (category_name)
LEFT JOIN ({EXTENDED_RATINGS}) r USING (rating_value)
LEFT JOIN ({EXTENDED_STOCK_LABELS}) a USING (availability_status)
LEFT JOIN ({EXTENDED_PRODUCT_TYPES}) p USING (product_type_name)
"""
