"""DuckDB reference queries that give each streaming job's expected final output in the tests."""

from shelfstar.plans.cleaning.sql import (
    FIELDS,
    PRICED_RECORDS,
    impute_and_repair_sql,
    render_per_amount,
)
from shelfstar.plans.staging.sql import valid_rows_sql
from shelfstar.plans.warehouse.load_sql import MEASURES, STAGED, VALUES

STREAM_CATEGORY_MEANS = f"""
SELECT category, field, count(amount) AS readable, count(*) - count(amount) AS missing,
       avg(amount) AS mean
FROM ({PRICED_RECORDS}) UNPIVOT INCLUDE NULLS (amount FOR field IN ({render_per_amount("@")}))
WHERE title IS NOT NULL AND category IS NOT NULL
GROUP BY category, field
"""

STREAM_HOURLY_QUALITY = f"""
SELECT time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start, count(*) AS records,
       count(*) - count(title) AS untitled, count(*) - count(category) AS uncategorised,
       count(*) - count(price) AS unpriced,
       count(*) FILTER (abs(price_incl_tax - tax - price_excl_tax) > 0.01) AS tax_mismatches,
       count(*) FILTER (abs(price - price_incl_tax) > 0.01) AS price_mismatches
FROM ({PRICED_RECORDS})
GROUP BY hour_start
"""

STREAM_LATEST_OFFERS = f"""
SELECT book_url, seq, scraped_at, title, price, contains(availability, 'In stock') AS in_stock,
       coalesce(available_quantity, 0) AS available_quantity,
       min(scraped_at) OVER offer AS first_seen_at, count(*) OVER offer AS records
FROM ({PRICED_RECORDS})
WINDOW offer AS (PARTITION BY book_url)
QUALIFY row_number() OVER (offer ORDER BY scraped_at DESC, seq DESC) = 1
"""

STREAM_DEDUP_RECORDS = (
    f"SELECT min(seq) AS seq, run_id, {FIELDS} FROM book_records GROUP BY ALL"
)

_WITH_STAGED_MEANS = f"""
SELECT * FROM ({PRICED_RECORDS})
LEFT JOIN (SELECT category, {render_per_amount("avg(@) AS @_mean")} FROM raw_books GROUP BY category)
    USING (category)
WHERE title IS NOT NULL
"""

STREAM_CLEAN_TO_STAGING = f"SELECT seq, {FIELDS} FROM ({valid_rows_sql(impute_and_repair_sql(_WITH_STAGED_MEANS))})"

STREAM_WAREHOUSE_LOAD = f"""
SELECT staging_id,
       if(upc IS NULL, NULL, dense_rank() OVER (ORDER BY first_id)) AS books_details_id,
       if(upc IS NULL, NULL, s.title) AS title, upc, {MEASURES}, {VALUES}
FROM (SELECT *, min(id) OVER (PARTITION BY title, upc) AS first_id FROM {STAGED}) s
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH accepted AS (
    SELECT seq, book_url, scraped_at, price FROM ({PRICED_RECORDS})
    WHERE price > 0
    QUALIFY (scraped_at <= max(scraped_at) OVER (
        PARTITION BY book_url ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT *, lag(price) OVER (PARTITION BY book_url ORDER BY seq) AS previous_price
FROM accepted
QUALIFY price <= 0.8::DOUBLE * previous_price
"""

STREAM_FETCH_OUTAGES = """
WITH failed AS (
    SELECT DISTINCT fetch_id, fetched_at, status,
           if(contains(url, '://'), regexp_extract(url, '://([^/]*)', 1), url) AS host
    FROM crawl_pages
    WHERE status <> 200
), marked AS (
    SELECT *, fetched_at > INTERVAL 5 MINUTES
              + lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) AS opens
    FROM failed
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY fetched_at) AS outage
      FROM marked)
GROUP BY host, outage
"""
