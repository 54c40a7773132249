-- DuckDB: the prices ten times above or below their sub-category's median.
WITH priced AS (
    SELECT
        pid,
        ingestion_date,
        lower(trim(category, ' ')) AS category_norm,
        lower(trim(sub_category, ' ')) AS sub_category_norm,
        selling_price_num,
        median(selling_price_num) OVER (PARTITION BY category_norm, sub_category_norm)
            AS median_price
    FROM bronze_listings
    WHERE selling_price_num > 0
)
SELECT *, if(selling_price_num > median_price, 'high', 'low') AS side
FROM priced
WHERE selling_price_num > 10 * median_price OR 10 * selling_price_num < median_price
