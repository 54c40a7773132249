-- DuckDB: quality faults per hour of crawl time, computed in one batch.
WITH typed AS (
    SELECT
        *,
        try_cast(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS DOUBLE) AS actual_price_num,
        try_cast(regexp_replace(selling_price, '[^0-9.]', '', 'g') AS DOUBLE) AS selling_price_num,
        try_cast(regexp_replace(average_rating, '[^0-9.]', '', 'g') AS DOUBLE)
            AS average_rating_num,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
hours AS (
    SELECT
        date_trunc('hour', crawled_ts) AS hour_start,
        count(*) AS row_count,
        count(*) FILTER (pid IS NULL) AS null_pids,
        count(*) FILTER (selling_price_num <= 0 OR actual_price_num <= 0) AS bad_prices,
        count(*) FILTER (average_rating_num NOT BETWEEN 0 AND 5) AS bad_ratings
    FROM typed
    GROUP BY ALL
)
SELECT *, null_pids + bad_prices + bad_ratings = 0 AS passed FROM hours
