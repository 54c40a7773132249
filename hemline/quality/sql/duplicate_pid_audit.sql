-- DuckDB: the pids with several raw rows, and how those rows differ.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
records AS (
    SELECT * EXCLUDE upload_date, count(*) AS copies FROM typed WHERE pid IS NOT NULL GROUP BY ALL
)
SELECT
    pid,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_records,
    count(DISTINCT selling_price) AS distinct_prices,
    count(DISTINCT seller) AS distinct_sellers,
    latest_ts,
    count(*) FILTER (crawled_ts IS NOT DISTINCT FROM latest_ts) AS tied_records
FROM (SELECT *, max(crawled_ts) OVER (PARTITION BY pid) AS latest_ts FROM records)
GROUP BY ALL
HAVING row_count >= 2
