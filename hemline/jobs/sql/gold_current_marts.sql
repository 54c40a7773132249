-- DuckDB: the three marts over each product's last load.
WITH current_rows AS (
    SELECT
        *,
        lower(trim(brand, ' ')) AS brand_norm,
        lower(trim(category, ' ')) AS category_norm,
        (actual_price_num - selling_price_num) / nullif(actual_price_num, 0) AS ratio
    FROM bronze_listings
    WHERE pid IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY pid)
)
SELECT
    CASE grouping(brand_norm, category_norm)
        WHEN 0 THEN 'snapshot_brand_category_summary'
        WHEN 1 THEN 'snapshot_brand_summary'
        ELSE 'snapshot_category_summary'
    END AS mart,
    brand_norm,
    category_norm,
    count(*) AS total_products,
    avg(selling_price_num) AS avg_selling_price,
    if(grouping(category_norm) = 1, avg(actual_price_num), NULL) AS avg_actual_price,
    avg(average_rating_num) AS avg_rating,
    avg(ratio) AS avg_discount_ratio,
    if(grouping(category_norm) = 1, count(*) FILTER (ratio > 0), NULL) AS num_discounted_products
FROM current_rows
GROUP BY GROUPING SETS (brand_norm, category_norm, (brand_norm, category_norm))
