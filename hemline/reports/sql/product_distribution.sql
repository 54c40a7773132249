-- DuckDB: listings per normalised category.
SELECT lower(trim(category, ' ')) AS category_norm, count(*) AS total_products
FROM bronze_listings
GROUP BY ALL
