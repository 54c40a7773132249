-- DuckDB: the brand by category mart, computed in one batch.
SELECT
    lower(trim(brand, ' ')) AS brand_norm,
    lower(trim(category, ' ')) AS category_norm,
    count(*) AS total_products,
    avg(selling_price_num) AS avg_selling_price,
    avg(average_rating_num) AS avg_rating,
    avg((actual_price_num - selling_price_num) / nullif(actual_price_num, 0)) AS avg_discount_ratio
FROM bronze_listings
GROUP BY ALL
