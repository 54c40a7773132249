-- DuckDB: the five largest brands in each category of the current catalogue.
WITH products AS (
    SELECT *
    FROM bronze_listings
    WHERE pid IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY pid)
),
sizes AS (
    SELECT
        lower(trim(category, ' ')) AS category_norm,
        lower(trim(brand, ' ')) AS brand_norm,
        count(*) AS product_count
    FROM products
    GROUP BY ALL
),
shares AS (
    SELECT *, product_count / sum(product_count) OVER (PARTITION BY category_norm) AS share
    FROM sizes
)
SELECT
    category_norm,
    row_number() OVER (PARTITION BY category_norm ORDER BY product_count DESC, brand_norm)::INTEGER
        AS brand_rank,
    brand_norm,
    product_count,
    share
FROM shares
WHERE brand_norm <> ''
QUALIFY brand_rank <= 5
