-- DuckDB: the price texts on which the lenient and the strict reading differ.
SELECT *
FROM (
    SELECT
        column_name,
        price_text,
        try_cast(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) AS lenient_value,
        try_cast(
            replace(regexp_extract(price_text, '[-+]?[0-9][0-9,]*(\.[0-9]+)?'), ',', '') AS DOUBLE
        ) AS strict_value,
        count(*) AS row_count
    FROM raw_listings UNPIVOT (price_text FOR column_name IN (actual_price, selling_price))
    GROUP BY column_name, price_text
)
WHERE lenient_value IS DISTINCT FROM strict_value
