"""Independent DuckDB reference queries used to test the star schema reports."""

_FACTS = """(
    SELECT f.*, d.* EXCLUDE (id),
           category_name, rating_value, availability_status, product_type_name,
           price::DECIMAL(24, 2) * available_quantity AS worth
    FROM books_fact f
    LEFT JOIN books_details d ON d.id = books_details_id
    LEFT JOIN category_info c ON c.id = category_id
    LEFT JOIN rating_info r ON r.id = rating_id
    LEFT JOIN availability_info a ON a.id = availability_id
    LEFT JOIN product_type p ON p.id = product_type_id
)"""

WAREHOUSE_FLAT_VIEW = f"""
SELECT id, title, upc, product_description, book_url, book_thumbnail_url, no_of_reviews,
       price, price_excl_tax, price_incl_tax, tax, available_quantity,
       category_name, rating_value, availability_status, product_type_name, created_at
FROM {_FACTS}
"""

CATEGORY_SUMMARY = f"""
SELECT category_name, count(*) AS facts, count(DISTINCT books_details_id) AS products,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       median(price::DOUBLE) AS median_price,
       avg(rating_value) FILTER (rating_value BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (availability_status = 'In Stock') / count(*) AS in_stock_share
FROM {_FACTS}
GROUP BY category_name
"""

STOCK_CUBE = f"""
SELECT created_at,
       grouping(category_name, rating_value, availability_status, product_type_name)::INTEGER
           AS rolled_up,
       category_name, rating_value, availability_status, product_type_name, count(*) AS facts,
       coalesce(sum(available_quantity), 0)::BIGINT AS units, coalesce(sum(worth), 0) AS stock_value
FROM {_FACTS}
GROUP BY created_at, CUBE (category_name, rating_value, availability_status, product_type_name)
"""

STOCK_VALUE_TREND = f"""
SELECT *,
       stock_value::DOUBLE / nullif(sum(stock_value) OVER (PARTITION BY created_at), 0) AS share,
       stock_value - lag(stock_value) OVER timeline AS change,
       avg(stock_value) OVER (timeline ROWS 3 PRECEDING) AS moving_mean
FROM (SELECT created_at, category_name, coalesce(sum(worth), 0) AS stock_value
      FROM {_FACTS} GROUP BY created_at, category_name)
WINDOW timeline AS (PARTITION BY category_name ORDER BY created_at)
"""

TOP_BOOKS_PER_CATEGORY = f"""
WITH newest AS (
    SELECT * FROM {_FACTS}
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, upc ORDER BY created_at DESC, id DESC) = 1
)
SELECT category_name,
       row_number() OVER (
           PARTITION BY category_name
           ORDER BY rating_value DESC, no_of_reviews DESC NULLS LAST, price NULLS LAST, id
       )::INTEGER AS place,
       id AS fact_id, title, upc, rating_value, no_of_reviews, price
FROM newest
WHERE availability_status = 'In Stock' AND category_name IS NOT NULL AND rating_value IS NOT NULL
QUALIFY place <= 10
"""

STOCK_VALUE_CLASSES = f"""
WITH newest AS (
    SELECT books_details_id, worth::DECIMAL(38, 2) AS stock_value FROM {_FACTS}
    WHERE books_details_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY books_details_id ORDER BY created_at DESC, id DESC) = 1
), ranked AS (
    SELECT books_details_id, row_number() OVER ranking AS place, stock_value,
           sum(stock_value) OVER ranking AS running_value, sum(stock_value) OVER () AS total
    FROM newest
    WHERE stock_value > 0
    WINDOW ranking AS (ORDER BY stock_value DESC, books_details_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN (running_value - stock_value) * 100 < total * 80 THEN 'A'
            WHEN (running_value - stock_value) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM ranked
"""

PRICE_BANDS = f"""
SELECT *, facts / sum(facts) OVER same_type AS share,
       sum(facts) OVER (same_type ORDER BY band_start) / sum(facts) OVER same_type
           AS cumulative_share
FROM (SELECT product_type_name, (floor(price / 5) * 5)::BIGINT AS band_start, count(*) AS facts
      FROM {_FACTS} WHERE price IS NOT NULL GROUP BY ALL)
WINDOW same_type AS (PARTITION BY product_type_name)
"""

TAX_RATE_SUMMARY = f"""
SELECT product_type_name,
       if(net > 0, sign(tax) * ((200 * abs(paid) + net) // (2 * net)), NULL) AS rate_percent,
       count(*) AS facts,
       coalesce(sum(price_excl_tax), 0) AS net_sum, coalesce(sum(tax), 0) AS tax_sum,
       count(*) FILTER (price_excl_tax + tax <> price_incl_tax) AS unbalanced
FROM (SELECT *, (price_excl_tax * 100)::BIGINT AS net, (tax * 100)::BIGINT AS paid FROM {_FACTS})
GROUP BY product_type_name, rate_percent
"""
