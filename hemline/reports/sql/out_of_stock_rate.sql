-- DuckDB: the percentage of each category's listings that are out of stock.
SELECT category, 100 * count(*) FILTER (out_of_stock_bool) / count(*) AS out_of_stock_rate
FROM bronze_listings
GROUP BY ALL
