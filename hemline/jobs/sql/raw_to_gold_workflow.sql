-- DuckDB: the brand summary after all raw records are loaded on top of the earlier loads.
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
        PARTITION BY pid
        ORDER BY crawled_ts DESC,
            _id DESC, title DESC, brand DESC, category DESC, sub_category DESC, actual_price DESC,
            selling_price DESC, description DESC, discount DESC, average_rating DESC,
            out_of_stock DESC, seller DESC, product_details DESC, crawled_at DESC, url DESC,
            images DESC
    )
),
bronze AS (
    SELECT brand, actual_price_num, selling_price_num, average_rating_num FROM latest
    UNION ALL
    SELECT brand, actual_price_num, selling_price_num, average_rating_num
    FROM bronze_listings
    WHERE ingestion_date <> DATE '2024-03-11'
),
silver AS (
    SELECT *, (actual_price_num - selling_price_num) / nullif(actual_price_num, 0) AS ratio
    FROM bronze
)
SELECT
    lower(trim(brand, ' ')) AS brand_norm,
    count(*) AS total_products,
    avg(selling_price_num) AS avg_selling_price,
    avg(actual_price_num) AS avg_actual_price,
    avg(average_rating_num) AS avg_rating,
    avg(ratio) AS avg_discount_ratio,
    count(*) FILTER (ratio > 0) AS num_discounted_products
FROM silver
GROUP BY ALL
