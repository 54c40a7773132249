-- DuckDB: each product's prices as versions with validity dates.
WITH marked AS (
    SELECT
        *,
        row_number() OVER history = 1
            OR actual_price_num IS DISTINCT FROM lag(actual_price_num) OVER history
            OR selling_price_num IS DISTINCT FROM lag(selling_price_num) OVER history AS is_new
    FROM bronze_listings
    WHERE pid IS NOT NULL
    WINDOW history AS (PARTITION BY pid ORDER BY ingestion_date)
),
numbered AS (
    SELECT
        *,
        (sum(is_new::INTEGER) OVER (PARTITION BY pid ORDER BY ingestion_date))::INTEGER AS version
    FROM marked
)
SELECT
    pid,
    version,
    actual_price_num,
    selling_price_num,
    min(ingestion_date) AS valid_from,
    lead(min(ingestion_date)) OVER (PARTITION BY pid ORDER BY version) AS valid_to,
    version = max(version) OVER (PARTITION BY pid) AS is_current,
    count(*) AS load_count
FROM numbered
GROUP BY pid, version, actual_price_num, selling_price_num
