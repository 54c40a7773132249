-- DuckDB: the brand summary of current products, rebuilt in full, and the newest load's effect.
WITH versions AS (
    SELECT
        *,
        lead(ingestion_date) OVER (PARTITION BY pid ORDER BY ingestion_date) AS replaced_on,
        (SELECT max(ingestion_date) FROM bronze_listings) AS newest
    FROM bronze_listings
    WHERE pid IS NOT NULL
)
SELECT
    lower(trim(brand, ' ')) AS brand_norm,
    count(*) FILTER (replaced_on IS NULL) AS total_products,
    avg(selling_price_num) FILTER (replaced_on IS NULL) AS avg_selling_price,
    avg(average_rating_num) FILTER (replaced_on IS NULL) AS avg_rating,
    max(ingestion_date) FILTER (replaced_on IS NULL) AS last_ingestion,
    count(*) FILTER (ingestion_date = newest) AS rows_added,
    count(*) FILTER (replaced_on = newest) AS rows_retracted
FROM versions
GROUP BY ALL
HAVING total_products > 0
