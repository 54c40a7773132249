-- DuckDB: the four checks on all of bronze.
WITH counts AS (
    SELECT
        count(*) AS row_count,
        count(*) FILTER (pid IS NULL) AS null_pids,
        count(*) FILTER (selling_price_num <= 0 OR actual_price_num <= 0) AS bad_prices,
        count(*) FILTER (average_rating_num NOT BETWEEN 0 AND 5) AS bad_ratings
    FROM bronze_listings
),
checks (check_name, observed, passed) AS (
    SELECT 'row_count_min_100', row_count, row_count >= 100 FROM counts
    UNION ALL SELECT 'no_null_pid', null_pids, null_pids = 0 FROM counts
    UNION ALL SELECT 'positive_prices', bad_prices, bad_prices = 0 FROM counts
    UNION ALL SELECT 'rating_range_0_5', bad_ratings, bad_ratings = 0 FROM counts
)
SELECT
    *,
    if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS status,
    (bool_and(passed) OVER ())::DOUBLE AS metric_value
FROM checks
