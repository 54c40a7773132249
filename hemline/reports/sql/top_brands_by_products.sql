-- DuckDB: the ten brands with the most listings.
SELECT brand, count(brand) AS total_products
FROM bronze_listings
GROUP BY brand
HAVING count(brand) > 0
QUALIFY row_number() OVER (ORDER BY count(brand) DESC, brand) <= 10
