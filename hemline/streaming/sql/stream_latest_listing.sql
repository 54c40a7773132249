-- DuckDB: each product's latest record, computed in one batch.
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
    WHERE pid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pid
        ORDER BY crawled_ts DESC, upload_date DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
)
SELECT
    pid,
    _id,
    seller,
    selling_price_num,
    lower(out_of_stock) IN ('true', '1', 'yes', 'y') AS out_of_stock_bool,
    crawled_ts,
    upload_date
FROM latest
