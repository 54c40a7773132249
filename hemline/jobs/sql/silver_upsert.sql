-- DuckDB: the current products after the raw records are merged in.
WITH products AS (
    SELECT *
    FROM bronze_listings
    WHERE pid IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY pid)
),
typed AS (
    SELECT
        *,
        try_cast(regexp_replace(selling_price, '[^0-9.]', '', 'g') AS DOUBLE) AS selling_price_num,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
latest AS (
    SELECT *
    FROM typed
    WHERE pid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pid
        ORDER BY crawled_ts DESC, upload_date DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
),
sides AS (
    SELECT pid, true AS is_stored, _id, seller, selling_price_num,
        make_timestamp(epoch_us(crawled_ts)) AS crawled_ts, ingestion_date
    FROM products
    UNION ALL
    SELECT pid, false, _id, seller, selling_price_num, crawled_ts, upload_date FROM latest
)
SELECT
    pid,
    CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY pid) = 2 THEN 'updated'
        ELSE 'inserted' END AS action,
    * EXCLUDE (pid, is_stored)
FROM sides
QUALIFY 1 = row_number() OVER (PARTITION BY pid ORDER BY crawled_ts DESC, is_stored DESC)
