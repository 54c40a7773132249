-- DuckDB: the ten brands with the highest mean selling price.
SELECT brand, avg(selling_price_num) AS avg_price
FROM bronze_listings
GROUP BY brand
QUALIFY row_number() OVER (ORDER BY round(avg(selling_price_num), 6) DESC, brand) <= 10
