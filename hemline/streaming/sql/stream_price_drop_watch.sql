-- DuckDB: the products priced a fifth below their peak, computed in one batch.
WITH typed AS (
    SELECT
        *,
        try_cast(regexp_replace(selling_price, '[^0-9.]', '', 'g') AS DOUBLE) AS selling_price_num,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
prices AS (
    SELECT
        pid,
        max(selling_price_num) AS peak_price,
        first(selling_price_num ORDER BY crawled_ts DESC, selling_price_num) AS latest_price,
        max(crawled_ts) AS latest_ts
    FROM typed
    WHERE pid IS NOT NULL AND crawled_ts IS NOT NULL AND selling_price_num > 0
    GROUP BY pid
)
SELECT *, 1 - latest_price / peak_price AS drop_ratio
FROM prices
WHERE 5 * latest_price <= 4 * peak_price
