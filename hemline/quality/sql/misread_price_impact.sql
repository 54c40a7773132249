-- DuckDB: stored selling prices against a strict reading of their text, per category.
WITH reread AS (
    SELECT
        *,
        try_cast(
            replace(regexp_extract(selling_price, '[-+]?[0-9][0-9,]*(\.[0-9]+)?'), ',', '')
                AS DOUBLE
        ) AS strict_price
    FROM bronze_listings
)
SELECT
    lower(trim(category, ' ')) AS category_norm,
    count(*) AS total_products,
    count(*) FILTER (selling_price_num IS DISTINCT FROM strict_price) AS misread_rows,
    avg(selling_price_num) AS avg_stored_price,
    avg(strict_price) AS avg_strict_price
FROM reread
GROUP BY ALL
