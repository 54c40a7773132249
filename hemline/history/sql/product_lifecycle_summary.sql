-- DuckDB: each product's loads, price changes and stock-outs.
WITH sightings AS (
    SELECT
        *,
        actual_price_num <> lag(actual_price_num IGNORE NULLS) OVER history
            OR selling_price_num <> lag(selling_price_num IGNORE NULLS) OVER history AS repriced,
        out_of_stock_bool AND lag(out_of_stock_bool IGNORE NULLS) OVER history IS NOT TRUE
            AS ran_out
    FROM bronze_listings
    WHERE pid IS NOT NULL
    WINDOW history AS (PARTITION BY pid ORDER BY ingestion_date)
)
SELECT
    pid,
    min(ingestion_date) AS first_ingestion,
    max(ingestion_date) AS last_ingestion,
    count(*) AS load_count,
    count(DISTINCT lower(trim(seller, ' '))) AS seller_count,
    count(*) FILTER (repriced) AS price_changes,
    count(*) FILTER (ran_out) AS stock_outs
FROM sightings
GROUP BY ALL
