-- DuckDB: out-of-stock rows, grouped by the next date on which their product is in stock.
WITH sightings AS (
    SELECT
        *,
        min(ingestion_date) FILTER (NOT out_of_stock_bool)
            OVER (PARTITION BY pid ORDER BY ingestion_date DESC) AS restock_date
    FROM bronze_listings
    WHERE pid IS NOT NULL
)
SELECT
    pid,
    min(ingestion_date) AS first_date,
    max(ingestion_date) AS last_date,
    count(*) AS load_count,
    restock_date,
    (restock_date - min(ingestion_date))::INTEGER AS days_to_restock
FROM sightings
WHERE out_of_stock_bool
GROUP BY pid, restock_date
