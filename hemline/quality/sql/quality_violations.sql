-- DuckDB: each bronze row once for every rule that it breaks.
WITH listings AS (
    SELECT pid, ingestion_date, actual_price_num, selling_price_num, average_rating_num
    FROM bronze_listings
)
SELECT 'no_null_pid' AS check_name, * FROM listings WHERE pid IS NULL
UNION ALL
SELECT 'positive_prices', * FROM listings WHERE least(selling_price_num, actual_price_num) <= 0
UNION ALL
SELECT 'rating_range_0_5', * FROM listings WHERE average_rating_num NOT BETWEEN 0 AND 5
