-- DuckDB: each load against the one before it.
WITH loads AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM bronze_listings
    GROUP BY ingestion_date
),
sizes AS (
    SELECT ingestion_date, count(*) AS row_count, median(selling_price_num) AS median_price
    FROM bronze_listings
    GROUP BY ALL
),
mix AS (
    SELECT
        ingestion_date,
        lower(trim(category, ' ')) AS category_norm,
        count(*) / row_count AS share
    FROM bronze_listings JOIN sizes USING (ingestion_date)
    GROUP BY ingestion_date, category_norm, row_count
),
common_mix AS (
    SELECT loads.ingestion_date, sum(least(later.share, earlier.share)) AS share
    FROM loads
    JOIN mix AS later USING (ingestion_date)
    JOIN mix AS earlier ON earlier.ingestion_date = previous_date
        AND earlier.category_norm IS NOT DISTINCT FROM later.category_norm
    GROUP BY ALL
),
retention AS (
    SELECT loads.ingestion_date, count(later.pid) / nullif(count(earlier.pid), 0) AS retained_share
    FROM loads
    JOIN bronze_listings AS earlier ON earlier.ingestion_date = previous_date
    LEFT JOIN bronze_listings AS later
        ON later.ingestion_date = loads.ingestion_date AND later.pid = earlier.pid
    GROUP BY ALL
)
SELECT
    ingestion_date,
    row_count,
    median_price,
    row_count / lag(row_count) OVER (ORDER BY ingestion_date) AS size_ratio,
    if(previous_date IS NULL, NULL, 1 - coalesce(common_mix.share, 0)) AS category_shift,
    retained_share
FROM loads
JOIN sizes USING (ingestion_date)
LEFT JOIN common_mix USING (ingestion_date)
LEFT JOIN retention USING (ingestion_date)
