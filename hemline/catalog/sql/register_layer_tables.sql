-- DuckDB: what each registered layer must hold.
SELECT 'raw' AS layer, count(*) AS row_count, count(DISTINCT nullif(pid, '')) AS distinct_keys,
    count(*) AS listings, NULL::DATE AS last_ingestion
FROM raw_listings
UNION ALL
SELECT unnest(['bronze', 'silver']), count(*), count(DISTINCT nullif(pid, '')), count(*),
    max(ingestion_date)
FROM bronze_listings
UNION ALL
SELECT
    'gold',
    count(*),
    count(nullif(brand_norm, '')),
    coalesce(sum(listings), 0)::BIGINT,
    max(loaded)
FROM (
    SELECT
        lower(trim(brand, ' ')) AS brand_norm,
        count(*) AS listings,
        max(ingestion_date) AS loaded
    FROM bronze_listings
    GROUP BY ALL
)
