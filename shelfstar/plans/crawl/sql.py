"""DuckDB reference queries for testing the crawl jobs that do not parse HTML."""

SUCCESSFUL_RESPONSES = r"""
SELECT fetch_id, run_id, url,
       CASE WHEN place.number <> '' THEN place.shop END AS shop,
       TRY_CAST(place.number AS INTEGER) AS page_no,
       html
FROM (
    SELECT *, regexp_extract(
        url, '(?s)^(.*)catalogue/page-([1-9][0-9]{0,8})\.html$', ['shop', 'number']) AS place
    FROM crawl_pages
    WHERE status = 200
)
"""

PAGE_SNAPSHOT = f"""
WITH requests AS (
    SELECT run_id, url, count(DISTINCT fetch_id) AS attempts,
           max(fetch_id) FILTER (status = 200) AS fetch_id,
           arg_max(fetched_at, fetch_id) FILTER (status = 200) AS fetched_at
    FROM crawl_pages
    GROUP BY run_id, url
)
SELECT DISTINCT run_id, url, if(page_no IS NULL, 'detail', 'listing') AS kind, shop, page_no,
       fetch_id, fetched_at, coalesce(length(html), 0)::INTEGER AS html_length, attempts
FROM requests JOIN ({SUCCESSFUL_RESPONSES}) USING (run_id, url, fetch_id)
"""
