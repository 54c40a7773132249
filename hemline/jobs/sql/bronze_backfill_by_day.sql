-- DuckDB: bronze after each upload day has replaced the load of its date.
WITH typed AS (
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
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upload_date, pid
        ORDER BY crawled_ts DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
)
SELECT upload_date AS ingestion_date, pid, _id, seller, crawled_ts, selling_price_num
FROM latest
UNION ALL
SELECT ingestion_date, pid, _id, seller, make_timestamp(epoch_us(crawled_ts)), selling_price_num
FROM bronze_listings
WHERE ingestion_date NOT IN (SELECT upload_date FROM raw_listings)
