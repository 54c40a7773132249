-- DuckDB: the three gold marts, one below the other.
WITH silver AS (
    SELECT
        *,
        lower(trim(brand, ' ')) AS brand_norm,
        lower(trim(category, ' ')) AS category_norm,
        (actual_price_num - selling_price_num) / nullif(actual_price_num, 0) AS ratio
    FROM bronze_listings
)
SELECT
    CASE grouping(brand_norm, category_norm)
        WHEN 0 THEN 'brand_category_summary' WHEN 1 THEN 'brand_summary' ELSE 'category_summary'
    END AS mart,
    brand_norm,
    category_norm,
    count(*) AS total_products,
    avg(selling_price_num) AS avg_selling_price,
    CASE WHEN grouping(category_norm) = 1 THEN avg(actual_price_num) END AS avg_actual_price,
    avg(average_rating_num) AS avg_rating,
    avg(ratio) AS avg_discount_ratio,
    CASE WHEN grouping(category_norm) = 1 THEN count(*) FILTER (ratio > 0) END
        AS num_discounted_products
FROM silver
GROUP BY GROUPING SETS ((brand_norm), (category_norm), (brand_norm, category_norm))
