-- DuckDB: each product as it was last loaded.
SELECT
    pid,
    ingestion_date,
    lower(trim(brand, ' ')) AS brand_norm,
    lower(trim(category, ' ')) AS category_norm,
    selling_price_num,
    (actual_price_num - selling_price_num) / nullif(actual_price_num, 0) AS discount_ratio,
    out_of_stock_bool,
    min(ingestion_date) OVER product AS first_ingestion,
    count(*) OVER product AS load_count
FROM bronze_listings
WHERE pid IS NOT NULL
WINDOW product AS (PARTITION BY pid)
QUALIFY ingestion_date = max(ingestion_date) OVER product
