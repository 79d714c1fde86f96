"""Independent DuckDB reference queries for testing the offer jobs."""

_OBSERVATIONS = """(
    SELECT *, split_part(book_url, 'catalogue/', 1) AS shop FROM raw_books
    QUALIFY id = max(id) OVER (PARTITION BY book_url, created_at)
)"""
_CURRENT = f"""(
    SELECT * FROM {_OBSERVATIONS} QUALIFY created_at = max(created_at) OVER (PARTITION BY book_url)
)"""
_TIMELINE = "(PARTITION BY book_url ORDER BY created_at)"

OFFER_HISTORY = f"""
WITH marked AS (
    SELECT *, (price, rating, availability)
              IS DISTINCT FROM lag((price, rating, availability)) OVER {_TIMELINE} AS opens
    FROM {_OBSERVATIONS}
), versions AS (
    SELECT book_url, version, price, rating, availability, min(created_at) AS valid_from,
           count(*) AS observations
    FROM (SELECT *, sum(opens::INTEGER) OVER {_TIMELINE}::INTEGER AS version FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (observations),
       lead(valid_from) OVER (PARTITION BY book_url ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, observations
FROM versions
"""

_DIFFERING = ", ".join(
    f"if(n.{name} IS DISTINCT FROM o.{name}, ['{name}'], [])"
    for name in ("availability", "category", "price", "rating", "title", "upc")
)

LOAD_CHANGES = f"""
WITH visits AS (
    SELECT shop, created_at AS later,
           lag(created_at) OVER (PARTITION BY shop ORDER BY created_at) AS earlier
    FROM (SELECT DISTINCT shop, created_at FROM {_OBSERVATIONS})
    QUALIFY earlier IS NOT NULL
), sides AS (
    SELECT * FROM visits JOIN {_OBSERVATIONS} USING (shop)
)
SELECT shop, book_url, later AS created_at, earlier AS previous_at,
       if(o.id IS NULL, 'added', if(n.id IS NULL, 'removed', 'changed')) AS change,
       if(change = 'changed', flatten([{_DIFFERING}]), []) AS changed_fields,
       o.price AS old_price, n.price AS new_price
FROM (SELECT * FROM sides WHERE created_at = earlier) o
FULL JOIN (SELECT * FROM sides WHERE created_at = later) n USING (shop, book_url, earlier, later)
WHERE change <> 'changed' OR len(changed_fields) > 0
"""

CATALOGUE_AS_OF = """
SELECT as_of, book_url, id, title, price, availability, created_at
FROM (SELECT make_timestamptz(2024, month, 1, 0, 0, 0, 'UTC') AS as_of FROM range(5, 9) t(month))
JOIN raw_books ON created_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, book_url ORDER BY created_at DESC, id DESC) = 1
    AND created_at > as_of - INTERVAL 672 HOURS
"""

STOCKOUT_SPELLS = f"""
SELECT book_url, min(created_at) AS started_at, max(created_at) AS last_seen_at,
       arg_max_null(next_at, created_at) AS restocked_at, count(*) AS observations
FROM (SELECT *, count(*) FILTER (availability) OVER {_TIMELINE} AS times_in_stock,
             lead(created_at) OVER {_TIMELINE} AS next_at
      FROM {_OBSERVATIONS})
WHERE availability IS NOT TRUE
GROUP BY book_url, times_in_stock
"""

STOCK_MOVEMENTS = f"""
SELECT created_at, category, count(*) AS pairs, sum(greatest(fall, 0))::BIGINT AS units_sold,
       sum(greatest(-fall, 0))::BIGINT AS units_restocked,
       coalesce(sum(greatest(fall, 0) * old_price), 0) AS revenue
FROM (SELECT *, lag(available_quantity::BIGINT) OVER {_TIMELINE} - available_quantity AS fall,
             lag(price) OVER {_TIMELINE} AS old_price
      FROM {_OBSERVATIONS} WHERE available_quantity IS NOT NULL)
WHERE fall IS NOT NULL
GROUP BY created_at, category
"""

SHOP_PRICE_COMPARISON = f"""
SELECT *, count(*) OVER product AS shops, rank() OVER (product ORDER BY price) AS price_rank,
       first_value(shop) OVER (product ORDER BY price, shop) AS cheapest_shop,
       (price - min(price) OVER product)::DECIMAL(10, 2) AS premium
FROM (SELECT upc, shop, min(price) AS price FROM {_CURRENT}
      WHERE availability AND price > 0 AND trim(upc, '0') <> '' GROUP BY upc, shop)
WINDOW product AS (PARTITION BY upc)
QUALIFY shops > 1
"""

CATEGORY_PRICE_INDEX = f"""
WITH seen AS (
    SELECT *, dense_rank() OVER (ORDER BY created_at) AS load_no FROM {_OBSERVATIONS}
), links AS (
    SELECT n.category, n.created_at, count(*) AS pairs, geomean(n.price::DOUBLE / o.price) AS link
    FROM seen n JOIN seen o ON o.book_url = n.book_url AND o.load_no = n.load_no - 1
    WHERE n.price > 0 AND o.price > 0
    GROUP BY n.category, n.created_at
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY created_at) AS price_index
FROM links
"""

PRICE_CORRELATIONS = f"""
SELECT category, measure, pairs,
       CASE WHEN NOT varies THEN NULL WHEN abs(r) < 1e-6 THEN 0 ELSE r END AS correlation
FROM (
    SELECT category, measure, count(price + value) AS pairs, corr(price, value) AS r,
           count(DISTINCT price) FILTER (value IS NOT NULL) > 1
               AND count(DISTINCT value) FILTER (price IS NOT NULL) > 1 AS varies
    FROM (SELECT * REPLACE (nullif(rating, 0) AS rating) FROM {_CURRENT})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (rating, available_quantity, no_of_reviews))
    GROUP BY category, measure
)
"""
