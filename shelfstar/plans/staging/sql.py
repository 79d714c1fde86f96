"""Independent DuckDB reference queries that define the staging jobs' expected output in tests."""

from shelfstar.plans.cleaning.sql import (
    CLEAN_RECORDS,
    FIELDS,
    cleaned,
    render_per_amount,
)

LOAD_TIME = "TIMESTAMPTZ '2025-01-06 00:00:00+00'"
_SPLIT_TIME = "TIMESTAMPTZ '2024-09-15 00:00:00+00'"
_HIGHEST_ID = "(SELECT coalesce(max(id), 0) FROM raw_books)"


def valid_rows_sql(cleaned_query: str) -> str:
    """Build SQL that keeps the cleaned records within staging's limits and rounds their amounts."""
    rounded_amounts = render_per_amount(
        "round(TRY_CAST(@::VARCHAR AS DECIMAL(38, 6)), 2) AS @_rounded"
    )
    return f"""
    SELECT * REPLACE ({render_per_amount("@_rounded::DECIMAL(10, 2) AS @")})
    FROM (SELECT *, {rounded_amounts} FROM ({cleaned_query}))
    WHERE length(title) <= 255 AND length(category) <= 100 AND length(product_type) <= 50
      AND coalesce(length(upc), 0) <= 50
      AND {render_per_amount("(@ IS NULL OR abs(@_rounded) < 100000000)", " AND ")}
    """


STAGED_ROWS = "SELECT * FROM raw_books"

DATABASE_ROUNDTRIP = STAGED_ROWS

CONFORMED_RECORDS = f"SELECT seq, {FIELDS} FROM ({valid_rows_sql(CLEAN_RECORDS)})"

REFUSED_RECORDS = f"""
SELECT *, CASE WHEN length(title) > 255 THEN 'title_too_long'
               WHEN length(category) > 100 THEN 'category_too_long'
               WHEN length(upc) > 50 THEN 'upc_too_long'
               WHEN length(product_type) > 50 THEN 'product_type_too_long'
               {render_per_amount("WHEN abs(@) >= 99999999.9949995 THEN '@_too_large'", " ")}
          END AS reason
FROM ({CLEAN_RECORDS})
WHERE reason IS NOT NULL
"""

FIRST_LOAD = f"""
SELECT row_number() OVER (ORDER BY seq) AS id, {FIELDS}, {LOAD_TIME} AS created_at
FROM ({CONFORMED_RECORDS})
"""

LOAD_STAGING = f"""
{STAGED_ROWS} UNION ALL SELECT * REPLACE (id + {_HIGHEST_ID} AS id) FROM ({FIRST_LOAD})
"""

RESUME_STAGING_LOAD = f"""
SELECT row_number() OVER (ORDER BY scraped_at >= {_SPLIT_TIME}, seq) AS id, {FIELDS},
       if(scraped_at < {_SPLIT_TIME}, {_SPLIT_TIME}, {LOAD_TIME}) AS created_at
FROM ({valid_rows_sql(cleaned(f"scraped_at < {_SPLIT_TIME}"))})
"""

STAMPED_RECORDS = f"SELECT seq, scraped_at, {LOAD_TIME} AS created_at FROM book_records"

CONTINUED_IDS = f"""
SELECT seq, row_number() OVER (ORDER BY seq) + {_HIGHEST_ID} AS id FROM book_records
"""

STAGE_SIZES = f"""
SELECT 'extracted' AS stage, count(*) AS row_count FROM book_records
UNION ALL SELECT 'cleaned', count(*) FROM ({CLEAN_RECORDS})
UNION ALL SELECT 'staged', count(*) FROM raw_books
"""

_PROFILED = "upc|price|rating|availability|category|product_type|tax|available_quantity|no_of_reviews"
_AGREEMENT = """
    count(*) FILTER (price_excl_tax IS NOT DISTINCT FROM price_incl_tax) AS net_equals_gross,
    count(*) FILTER (price IS NOT DISTINCT FROM price_incl_tax) AS price_equals_gross,
    count(*) FILTER (price IS NOT DISTINCT FROM price_excl_tax) AS price_equals_net
"""

PRICE_AGREEMENT = f"SELECT count(*) AS row_count, {_AGREEMENT} FROM raw_books"

_VARIETY = ", ".join(
    f"count(DISTINCT [{name}]) AS distinct_{name}" for name in _PROFILED.split("|")
)

PROFILE_STAGING = (
    f"SELECT count(*) AS row_count, {_VARIETY}, {_AGREEMENT} FROM raw_books"
)

DISTINCT_VALUES = f"""
SELECT DISTINCT column_name, value
FROM (SELECT COLUMNS('^({_PROFILED})$')::VARCHAR FROM raw_books)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
"""

LOAD_DRIFT = """
WITH shares AS (
    SELECT created_at, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY created_at, column_name) AS share
    FROM (SELECT created_at, category, rating::VARCHAR AS rating,
                 availability::VARCHAR AS availability, product_type FROM raw_books)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (category, rating, availability, product_type))
    GROUP BY created_at, column_name, value
), loads AS (
    SELECT created_at AS later, lag(created_at) OVER (ORDER BY created_at) AS earlier
    FROM (SELECT DISTINCT created_at FROM raw_books)
), compared AS (
    SELECT later, column_name, value,
           coalesce(max(share) FILTER (created_at = later), 0) AS new_share,
           coalesce(max(share) FILTER (created_at = earlier), 0) AS old_share
    FROM loads JOIN shares ON created_at IN (earlier, later)
    WHERE earlier IS NOT NULL
    GROUP BY later, column_name, value
)
SELECT later AS created_at, column_name, sum(abs(new_share - old_share)) / 2 AS distance,
       count(*) FILTER (old_share = 0) AS new_values, count(*) FILTER (new_share = 0) AS lost_values
FROM compared
GROUP BY later, column_name
"""

PRICE_OUTLIERS = """
WITH quartiles AS (
    SELECT category, list(price ORDER BY price)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(price ORDER BY price)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM raw_books
    WHERE price IS NOT NULL
    GROUP BY category
)
SELECT id, r.category, price, q1, q3,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price < q1 - 3 * (q3 - q1) THEN 'low'
            WHEN price > q3 + 3 * (q3 - q1) THEN 'high' END AS reason
FROM raw_books r JOIN quartiles q ON r.category IS NOT DISTINCT FROM q.category
WHERE reason IS NOT NULL
"""
