-- DuckDB: per load, the rows that reports cannot use, and whether each kind stays within 5%.
SELECT
    ingestion_date,
    count(*) AS row_count,
    count(*) FILTER (brand IS NULL OR trim(brand, ' ') = '') AS unbranded,
    count(*) FILTER (category IS NULL OR trim(category, ' ') = '') AS unfiled,
    count(*) - count(selling_price_num) AS unpriced,
    count(*) FILTER ((actual_price_num - selling_price_num) / nullif(actual_price_num, 0) < 0)
        AS marked_up,
    count(*) - count(crawled_ts) AS undated,
    greatest(unbranded, unfiled, unpriced, marked_up, undated) <= 0.05 * row_count AS passed
FROM bronze_listings
GROUP BY ingestion_date
