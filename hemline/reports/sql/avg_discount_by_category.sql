-- DuckDB: mean advertised discount and selling price per category, rounded half up.
WITH silver AS (
    SELECT
        *,
        try_cast(regexp_extract(discount, '([0-9]+(\.[0-9]+)?)[\s\pZ]*%', 1) AS DOUBLE)
            AS discount_num
    FROM bronze_listings
)
SELECT
    category,
    round(avg(discount_num)::DECIMAL(38, 8), 2)::DOUBLE AS avg_discount,
    round(avg(selling_price_num)::DECIMAL(38, 8), 2)::DOUBLE AS avg_selling_price
FROM silver
GROUP BY ALL
