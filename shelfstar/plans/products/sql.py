"""Independent DuckDB reference queries that define the product jobs' expected output in tests."""

PRODUCT_MASTER = """
WITH coded AS (
    SELECT * FROM raw_books WHERE trim(upc, '0') <> ''
), elected_titles AS (
    SELECT upc, first(title ORDER BY votes DESC, title) AS title, count(*) AS titles
    FROM (SELECT upc, title, count(DISTINCT book_url) AS votes FROM coded GROUP BY ALL)
    GROUP BY upc
), elected_categories AS (
    SELECT upc, first(category ORDER BY votes DESC, category) AS category, count(*) AS categories
    FROM (SELECT upc, category, count(DISTINCT book_url) AS votes FROM coded
          WHERE category <> 'Others' GROUP BY ALL)
    GROUP BY upc
)
SELECT upc, title, category, offers, titles, coalesce(categories, 0) AS categories
FROM (SELECT upc, count(DISTINCT book_url) AS offers FROM coded GROUP BY upc)
JOIN elected_titles USING (upc)
LEFT JOIN elected_categories USING (upc)
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE sightings AS (
    SELECT book_url, upc FROM book_records UNION SELECT book_url, upc FROM raw_books
), coded AS (
    SELECT * FROM sightings WHERE trim(upc, '0') <> ''
), reached (book_url, other_url) AS (
    SELECT book_url, book_url FROM sightings
    UNION
    SELECT r.book_url, b.book_url
    FROM reached r JOIN coded a ON a.book_url = r.other_url JOIN coded b ON b.upc = a.upc
)
SELECT r.book_url, min(other_url) AS group_url, count(DISTINCT other_url) AS group_urls,
       count(DISTINCT upc) AS group_upcs
FROM reached r LEFT JOIN coded c ON c.book_url = other_url
GROUP BY r.book_url
"""
