-- DuckDB: for each product and each load from its first on, whether that load has it.
WITH arrivals AS (
    SELECT pid, min(ingestion_date) AS first_ingestion
    FROM bronze_listings
    WHERE pid IS NOT NULL
    GROUP BY ALL
),
chances AS (
    SELECT *
    FROM arrivals
    JOIN (SELECT DISTINCT ingestion_date FROM bronze_listings) ON ingestion_date >= first_ingestion
)
SELECT
    first_ingestion,
    ingestion_date,
    count(seen.pid) AS product_count,
    count(seen.pid) / count(*) AS retained_share
FROM chances
LEFT JOIN bronze_listings AS seen USING (pid, ingestion_date)
GROUP BY ALL
