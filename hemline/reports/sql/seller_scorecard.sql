-- DuckDB: each seller's range, rating and availability, with its offers compared pair by pair.
WITH silver AS (
    SELECT *, lower(trim(seller, ' ')) AS seller_norm FROM bronze_listings
),
offers AS (
    SELECT seller_norm, pid, min(selling_price_num) AS price
    FROM silver
    WHERE selling_price_num > 0
    GROUP BY ALL
),
rivalry AS (
    SELECT
        own.seller_norm,
        count(DISTINCT own.pid) AS contested,
        count(DISTINCT own.pid) FILTER (other.price < own.price) AS undercut
    FROM offers AS own
    JOIN offers AS other
        ON other.pid = own.pid AND other.seller_norm IS DISTINCT FROM own.seller_norm
    GROUP BY ALL
)
SELECT
    silver.seller_norm,
    count(*) AS listing_count,
    count(DISTINCT pid) AS product_count,
    avg(average_rating_num) AS avg_rating,
    100 * count(*) FILTER (out_of_stock_bool) / count(*) AS out_of_stock_rate,
    coalesce(contested, 0) AS contested_products,
    coalesce(undercut, 0) AS undercut_products
FROM silver
LEFT JOIN rivalry ON rivalry.seller_norm IS NOT DISTINCT FROM silver.seller_norm
GROUP BY ALL
