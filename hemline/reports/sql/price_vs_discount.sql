-- DuckDB: mean prices and advertised discount per category and brand.
WITH silver AS (
    SELECT
        *,
        try_cast(regexp_extract(discount, '([0-9]+(\.[0-9]+)?)[\s\pZ]*%', 1) AS DOUBLE)
            AS discount_num
    FROM bronze_listings
)
SELECT
    category,
    brand,
    avg(actual_price_num) AS avg_actual,
    avg(selling_price_num) AS avg_selling,
    round(avg(discount_num)::DECIMAL(38, 8), 2)::DOUBLE AS avg_discount
FROM silver
GROUP BY ALL
