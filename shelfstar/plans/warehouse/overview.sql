-- A first look at staging and the star. Copy this file to start one of your own.

-- How large each staging load is, and how often its three prices agree.
SELECT created_at,
       count(*) AS staged_rows,
       count_if(price_excl_tax <=> price_incl_tax) AS net_equals_gross,
       count_if(price <=> price_incl_tax) AS price_equals_gross,
       count_if(price <=> price_excl_tax) AS price_equals_net
FROM raw_books
GROUP BY created_at;

-- Staged categories that the star does not know yet.
SELECT category FROM raw_books WHERE category IS NOT NULL GROUP BY category
EXCEPT ALL
SELECT category_name FROM category_info;

-- Facts and units for each product type, rating and stock status.
WITH totals AS (
    SELECT product_type_id, rating_id, availability_id,
           count(*) AS facts, sum(available_quantity) AS units
    FROM books_fact
    GROUP BY ALL
)
SELECT product_type_name, rating_value, availability_status,
       sum(facts) AS facts, sum(units) AS units
FROM totals
LEFT JOIN product_type ON product_type.id = product_type_id
LEFT JOIN rating_info ON rating_info.id = rating_id
LEFT JOIN availability_info ON availability_info.id = availability_id
GROUP BY ALL;

-- Products stored more than once; compacting the star would merge them.
SELECT title, upc, count(*) AS copies
FROM books_details
GROUP BY title, upc
HAVING count(*) > 1;
