-- DuckDB: missing, readable and unreadable cells per upload day and parsed column.
WITH typed AS (
    SELECT
        *,
        try_cast(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS DOUBLE) AS actual_price_num,
        try_cast(regexp_replace(selling_price, '[^0-9.]', '', 'g') AS DOUBLE) AS selling_price_num,
        try_cast(regexp_replace(average_rating, '[^0-9.]', '', 'g') AS DOUBLE)
            AS average_rating_num,
        CASE WHEN regexp_full_match(crawled_at, '\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d')
            THEN try_strptime(crawled_at, '%d/%m/%Y, %H:%M:%S') END AS crawled_ts
    FROM raw_listings
),
cells (upload_date, column_name, cell, parsed) AS (
    SELECT upload_date, 'actual_price', actual_price, actual_price_num IS NOT NULL FROM typed
    UNION ALL
    SELECT upload_date, 'selling_price', selling_price, selling_price_num IS NOT NULL FROM typed
    UNION ALL
    SELECT upload_date, 'average_rating', average_rating, average_rating_num IS NOT NULL FROM typed
    UNION ALL
    SELECT upload_date, 'discount', discount, regexp_matches(discount, '[0-9][\s\pZ]*%') FROM typed
    UNION ALL
    SELECT upload_date, 'crawled_at', crawled_at, crawled_ts IS NOT NULL FROM typed
),
classified AS (
    SELECT
        *,
        trim(cell, ' ') <> '' AND NOT parsed AS failed,
        count(*) OVER (PARTITION BY upload_date, column_name, cell) AS copies
    FROM cells
)
SELECT
    upload_date,
    column_name,
    count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing_count,
    count(*) FILTER (parsed) AS parsed_count,
    count(*) FILTER (failed) AS failed_count,
    first(cell ORDER BY copies DESC, cell) FILTER (failed) AS top_failed_text
FROM classified
GROUP BY ALL
