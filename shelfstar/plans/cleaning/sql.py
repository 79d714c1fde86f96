"""Independent DuckDB reference queries that give the cleaning jobs' expected results in tests."""

from shelfstar.schemas import AMOUNT_COLUMNS, RECORD_FIELDS

FIELDS = ", ".join(RECORD_FIELDS)
_OUTER_SPACE = r"'^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$'"


def render_per_amount(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each amount column, replacing ``@`` with the column name."""
    return separator.join(template.replace("@", name) for name in AMOUNT_COLUMNS)


NORMALIZE_PRICES = rf"""
WITH pieces AS (
    SELECT seq, field, printed,
           regexp_replace(replace(printed, 'Â', ''), {_OUTER_SPACE}, '', 'g') AS tidy,
           left(tidy, 1) AS symbol,
           regexp_replace(replace(tidy, symbol, ''), {_OUTER_SPACE}, '', 'g') AS digits,
           TRY_CAST(digits AS DOUBLE) AS number
    FROM book_records UNPIVOT INCLUDE NULLS (printed FOR field IN ({render_per_amount("@")}))
), judged AS (
    SELECT seq, field,
           CASE WHEN coalesce(printed, '') = '' THEN 'missing'
                WHEN symbol NOT IN ('£', '$') THEN 'unknown_currency'
                WHEN NOT regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  OR NOT coalesce(isfinite(number), false) THEN 'unparsable'
                WHEN symbol = '£' THEN 'pounds'
                ELSE 'dollars' END AS outcome,
           CASE outcome WHEN 'pounds' THEN number
                        WHEN 'dollars' THEN printf('%.2f', number * 0.75)::DOUBLE END AS amount
    FROM pieces
)
SELECT seq, {render_per_amount("max(amount) FILTER (field = '@') AS @")},
       {render_per_amount("max(outcome) FILTER (field = '@') AS @_outcome")}
FROM judged
GROUP BY seq
"""

PRICED_RECORDS = f"""
SELECT * FROM (SELECT * EXCLUDE ({render_per_amount("@")}) FROM book_records)
JOIN ({NORMALIZE_PRICES}) USING (seq)
"""


def impute_and_repair_sql(source_query: str) -> str:
    """Build SQL that imputes amounts, converts types, applies defaults and reconciles prices.

    ``source_query`` must return the parsed amounts and their ``_mean`` columns.
    """
    return f"""
    WITH filled AS (
        SELECT * REPLACE (
            {render_per_amount("CASE WHEN category IS NOT NULL THEN coalesce(@, @_mean) END AS @")},
            coalesce(list_position(['One', 'Two', 'Three', 'Four', 'Five'], rating), 0) AS rating,
            contains(availability, 'In stock') AS availability,
            coalesce(category, 'Others') AS category,
            coalesce(product_type, 'Books') AS product_type,
            coalesce(available_quantity, 0) AS available_quantity
        ), {render_per_amount("category IS NOT NULL AND @ IS NULL AND @_mean IS NOT NULL AS @_filled")}
        FROM ({source_query})
    ), tested AS (
        SELECT *,
               if(abs(price_incl_tax - tax - price_excl_tax) > 0.01, price_excl_tax, NULL)
                   AS old_net,
               if(abs(price - price_incl_tax) > 0.01, price, NULL) AS old_price
        FROM filled
    )
    SELECT * REPLACE (if(old_net IS NULL, price_excl_tax, price_incl_tax - tax) AS price_excl_tax,
                      if(old_price IS NULL, price, price_incl_tax) AS price)
    FROM tested
    """


def cleaned(batch_key: str = "seq IS NULL") -> str:
    """Build SQL that cleans records separately for each value of the ``batch_key`` expression."""
    return impute_and_repair_sql(f"""
        SELECT *, {render_per_amount(f"avg(@) OVER (PARTITION BY {batch_key}, category) AS @_mean")}
        FROM ({PRICED_RECORDS})
        WHERE title IS NOT NULL
          AND seq IN (SELECT min(seq) FROM book_records GROUP BY {batch_key}, {FIELDS})
    """)


CLEAN_RECORDS = f"SELECT seq, {FIELDS} FROM ({cleaned()})"

BACKFILL_CLEANED_RUNS = f"SELECT seq, run_id, {FIELDS} FROM ({cleaned('run_id')})"

FILL_CATEGORY_MEANS = f"""
SELECT seq, category, {render_per_amount("coalesce(@, @_mean) AS @")},
       {render_per_amount("(r.@ IS NULL AND @_mean IS NOT NULL)::INTEGER", " + ")} AS filled
FROM ({PRICED_RECORDS}) r
LEFT JOIN (
    SELECT category, {render_per_amount("avg(@) AS @_mean")} FROM ({PRICED_RECORDS}) GROUP BY category
) USING (category)
"""

PRICE_REPAIR_LOG = f"""
WITH records AS ({cleaned()})
SELECT seq, 'price_excl_tax' AS field, old_net AS old_value, price_excl_tax AS new_value,
       price_incl_tax_filled OR tax_filled AS from_mean
FROM records WHERE old_net IS NOT NULL
UNION ALL
SELECT seq, 'price', old_price, price, price_incl_tax_filled
FROM records WHERE old_price IS NOT NULL
"""

DUPLICATE_RECORDS = f"""
SELECT min(seq) AS kept_seq, max(seq) AS last_seq, book_url, count(*) AS copies,
       count(DISTINCT run_id) AS runs
FROM book_records
GROUP BY {FIELDS}
HAVING count(*) > 1
"""

QUALITY_REPORT = f"""
WITH firsts AS (
    SELECT * FROM ({NORMALIZE_PRICES})
    WHERE seq IN (SELECT min(seq) FROM book_records GROUP BY {FIELDS})
)
SELECT r.run_id, count(*) AS records, count(*) - count(f.seq) AS duplicates,
       count(f.seq) - count(c.seq) AS untitled, count(c.seq) AS cleaned,
       {render_per_amount("count(*) FILTER (f.@_outcome = 'unknown_currency')", " + ")}
           AS unknown_currency,
       {render_per_amount("count(*) FILTER (f.@_outcome = 'unparsable')", " + ")} AS unparsable,
       {render_per_amount("count(*) FILTER (c.@_filled)", " + ")} AS filled,
       {render_per_amount("count(c.seq) - count(c.@)", " + ")} AS null_amounts,
       count(old_net) AS tax_mismatches, count(old_price) AS price_mismatches
FROM book_records r
LEFT JOIN firsts f ON f.seq = r.seq
LEFT JOIN ({cleaned()}) c ON c.seq = r.seq
GROUP BY r.run_id
"""

FREQUENT_VALUES = """
SELECT column_name, value, count(*) AS estimate
FROM book_records
UNPIVOT (value FOR column_name IN (title, upc, product_description, book_thumbnail_url, category))
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM book_records)
"""

RAW_RECORDS = f"SELECT seq, {FIELDS} FROM book_records"

DISTINCT_RECORDS = f"SELECT min(seq) AS seq, {FIELDS} FROM book_records GROUP BY ALL"

TITLED_RECORDS = f"{RAW_RECORDS} WHERE title IS NOT NULL"

DEFAULTED_RECORDS = """
SELECT seq, coalesce(category, 'Others') AS category,
       coalesce(product_type, 'Books') AS product_type,
       coalesce(available_quantity, 0) AS available_quantity
FROM book_records
"""

STRIPPED_TITLES = f"""
SELECT seq, title AS printed, regexp_replace(title, {_OUTER_SPACE}, '', 'g') AS title
FROM book_records
"""

REDECODED_PRICES = f"""
SELECT seq, price AS printed,
       regexp_replace(replace(price, 'Â', ''), {_OUTER_SPACE}, '', 'g') AS price
FROM book_records
"""

POUND_PRICES = f"""
SELECT seq, r.price AS printed, if(price_outcome = 'pounds', n.price, NULL) AS price
FROM book_records r JOIN ({NORMALIZE_PRICES}) n USING (seq)
"""

DOLLAR_PRICES = f"""
SELECT seq, r.price AS printed, if(price_outcome = 'dollars', n.price, NULL) AS price
FROM book_records r JOIN ({NORMALIZE_PRICES}) n USING (seq)
"""

NUMERIC_RATINGS = """
SELECT seq, rating AS printed,
       coalesce(list_position(['One', 'Two', 'Three', 'Four', 'Five'], rating), 0) AS rating
FROM book_records
"""

STOCK_FLAGS = """
SELECT seq, availability AS printed, contains(availability, 'In stock') AS availability
FROM book_records
"""

WHOLE_QUANTITIES = """
SELECT seq, available_quantity AS printed, coalesce(available_quantity, 0) AS available_quantity
FROM book_records
"""

RECONCILED_NET_PRICES = f"""
SELECT seq, if(wrong, price_incl_tax - tax, price_excl_tax) AS price_excl_tax,
       if(wrong, n.price_excl_tax, NULL) AS price_excl_tax_replaced
FROM (SELECT *, abs(price_incl_tax - tax - price_excl_tax) > 0.01 AS wrong
      FROM ({NORMALIZE_PRICES})) n
"""

RECONCILED_LIST_PRICES = f"""
SELECT seq, if(wrong, price_incl_tax, price) AS price, if(wrong, n.price, NULL) AS price_replaced
FROM (SELECT *, abs(price - price_incl_tax) > 0.01 AS wrong FROM ({NORMALIZE_PRICES})) n
"""
