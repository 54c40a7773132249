-- DuckDB: each upload day's rows by days since their crawl.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
lags AS (
    SELECT upload_date, (upload_date - crawled_ts::DATE)::INTEGER AS lag_days, count(*) AS row_count
    FROM typed
    GROUP BY ALL
),
shares AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY upload_date) AS share FROM lags
)
SELECT
    *,
    (
        SELECT sum(shorter.share)
        FROM shares AS shorter
        WHERE shorter.upload_date = shares.upload_date AND shorter.lag_days <= shares.lag_days
    ) AS cumulative_share
FROM shares
