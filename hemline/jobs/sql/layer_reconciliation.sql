-- DuckDB: what becomes of each upload day's rows.
WITH records AS (
    SELECT *, count(*) AS copies FROM raw_listings GROUP BY ALL
),
products AS (
    SELECT upload_date, pid, sum(copies) AS copies, count(*) AS records FROM records GROUP BY ALL
)
SELECT
    upload_date,
    sum(copies)::BIGINT AS raw_rows,
    sum(copies - records)::BIGINT AS exact_repeats,
    sum(records - 1)::BIGINT AS superseded_rows,
    count(*) AS bronze_rows,
    count(*) AS silver_rows,
    count(*) AS gold_products
FROM products
GROUP BY ALL
