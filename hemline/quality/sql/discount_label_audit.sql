-- DuckDB: the listings whose discount label is over a point from their prices.
WITH percents AS (
    SELECT
        pid,
        ingestion_date,
        seller,
        try_cast(regexp_extract(discount, '([0-9]+(\.[0-9]+)?)[\s\pZ]*%', 1) AS DOUBLE)
            AS label_percent,
        100 * (actual_price_num - selling_price_num) / nullif(actual_price_num, 0) AS price_percent
    FROM bronze_listings
)
SELECT *, label_percent - price_percent AS gap
FROM percents
WHERE round(abs(gap), 6) > 1
