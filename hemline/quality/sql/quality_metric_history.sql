-- DuckDB: the checks and the pass metric, load by load.
WITH counts AS (
    SELECT
        ingestion_date,
        count(*) AS row_count,
        count(*) FILTER (pid IS NULL) AS null_pids,
        count(*) FILTER (selling_price_num <= 0 OR actual_price_num <= 0) AS bad_prices,
        count(*) FILTER (average_rating_num NOT BETWEEN 0 AND 5) AS bad_ratings
    FROM bronze_listings
    GROUP BY ALL
),
points AS (
    SELECT
        *,
        (row_count >= 100 AND null_pids + bad_prices + bad_ratings = 0)::DOUBLE AS metric_value
    FROM counts
)
SELECT
    *,
    (
        SELECT max(earlier.ingestion_date)
        FROM points AS earlier
        WHERE earlier.metric_value = 1 AND earlier.ingestion_date <= points.ingestion_date
    ) AS last_passing_date
FROM points
