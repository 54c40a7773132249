-- DuckDB: each brand's size and prices from load to load.
WITH silver AS (
    SELECT
        lower(trim(brand, ' ')) AS brand_norm,
        ingestion_date,
        selling_price_num,
        avg(selling_price_num) OVER (
            PARTITION BY brand_norm ORDER BY ingestion_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
        ) AS week_mean
    FROM bronze_listings
)
SELECT
    brand_norm,
    ingestion_date,
    count(*) AS total_products,
    avg(selling_price_num) AS avg_selling_price,
    count(*) - lag(count(*)) OVER (PARTITION BY brand_norm ORDER BY ingestion_date)
        AS product_change,
    max(week_mean) AS avg_price_7d
FROM silver
GROUP BY brand_norm, ingestion_date
