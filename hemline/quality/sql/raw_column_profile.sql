-- DuckDB: nulls, blanks, distinct values and lengths per upload day and column.
SELECT
    upload_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    avg(length(cell)) AS avg_length
FROM raw_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE upload_date)))
GROUP BY ALL
