-- DuckDB: products that chains of shared photos connect, by transitive closure.
WITH RECURSIVE products AS (
    SELECT *
    FROM bronze_listings
    WHERE pid IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY pid)
),
shown AS (
    SELECT DISTINCT pid, unnest(regexp_extract_all(images, 'https?://[^''",\[\]\s\pZ]*')) AS address
    FROM products
),
photos AS (
    SELECT * FROM shown QUALIFY count(*) OVER (PARTITION BY address) <= 100
),
links AS (
    SELECT DISTINCT a.pid AS one, b.pid AS other FROM photos AS a JOIN photos AS b USING (address)
),
reach (pid, reached) AS (
    SELECT pid, pid FROM products
    UNION
    SELECT pid, other FROM reach JOIN links ON reached = one
)
SELECT pid, min(reached) AS group_pid, count(*) AS group_size
FROM reach
GROUP BY pid
