-- DuckDB: each product's most recent record, and all records without a key.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY pid) AS copies
    FROM typed
    WHERE pid <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pid
        ORDER BY crawled_ts DESC, upload_date DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
)
SELECT pid, _id, title, seller, selling_price, crawled_ts, upload_date, copies FROM latest
UNION ALL
SELECT pid, _id, title, seller, selling_price, crawled_ts, upload_date, 1
FROM typed
WHERE coalesce(pid, '') = ''
