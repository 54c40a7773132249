-- DuckDB: the fifteen best-rated brands.
WITH summary AS (
    SELECT
        lower(trim(brand, ' ')) AS brand,
        count(*) AS total_products,
        avg((actual_price_num - selling_price_num) / nullif(actual_price_num, 0)) AS avg_discount,
        avg(average_rating_num) AS avg_rating,
        avg(selling_price_num) AS avg_price
    FROM bronze_listings
    GROUP BY 1
)
SELECT *
FROM summary
QUALIFY row_number() OVER (ORDER BY round(avg_rating, 6) DESC, brand) <= 15
