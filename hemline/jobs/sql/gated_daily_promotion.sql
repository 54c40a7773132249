-- DuckDB: each upload day's checks, and the rows that reach silver.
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
latest AS (
    SELECT *
    FROM typed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upload_date, pid
        ORDER BY crawled_ts DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
),
days AS (
    SELECT
        upload_date,
        count(*) AS bronze_rows,
        count(*) FILTER (pid IS NULL) AS null_pids,
        count(*) FILTER (selling_price_num <= 0 OR actual_price_num <= 0) AS bad_prices,
        count(*) FILTER (average_rating_num NOT BETWEEN 0 AND 5) AS bad_ratings
    FROM latest
    GROUP BY ALL
)
SELECT
    *,
    if(bronze_rows >= 100 AND null_pids + bad_prices + bad_ratings = 0, 'PASS', 'FAIL') AS status,
    if(status = 'PASS', bronze_rows, 0) AS silver_rows
FROM days
