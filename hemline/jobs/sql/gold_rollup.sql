-- DuckDB: subtotals from the whole catalogue down to category, sub-category and brand.
WITH silver AS (
    SELECT
        *,
        lower(trim(category, ' ')) AS category_norm,
        lower(trim(sub_category, ' ')) AS sub_category_norm,
        lower(trim(brand, ' ')) AS brand_norm,
        unnest([0, 1, 2, 3]) AS depth
    FROM bronze_listings
)
SELECT
    depth,
    if(depth >= 1, category_norm, NULL) AS category_norm,
    if(depth >= 2, sub_category_norm, NULL) AS sub_category_norm,
    if(depth >= 3, brand_norm, NULL) AS brand_norm,
    count(*) AS total_products,
    count(DISTINCT pid) AS distinct_products,
    avg(selling_price_num) AS avg_selling_price,
    avg(average_rating_num) AS avg_rating
FROM silver
GROUP BY 1, 2, 3, 4
