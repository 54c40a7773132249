-- DuckDB: the distinct records, computed in one batch.
SELECT _id, pid, crawled_at, seller, selling_price
FROM (SELECT DISTINCT * EXCLUDE upload_date FROM raw_listings)
