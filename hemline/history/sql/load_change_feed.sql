-- DuckDB: each load against the one before it, product by product.
WITH loads AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM bronze_listings
    GROUP BY ingestion_date
),
later AS (
    SELECT loads.*, pid, selling_price_num, out_of_stock_bool, seller
    FROM loads JOIN bronze_listings USING (ingestion_date)
    WHERE pid IS NOT NULL AND previous_date IS NOT NULL
),
earlier AS (
    SELECT loads.*, pid, selling_price_num, out_of_stock_bool, seller
    FROM loads JOIN bronze_listings ON bronze_listings.ingestion_date = previous_date
    WHERE pid IS NOT NULL
)
SELECT
    ingestion_date,
    pid,
    previous_date,
    CASE WHEN earlier.pid IS NULL THEN 'added' WHEN later.pid IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    earlier.selling_price_num AS old_price,
    later.selling_price_num AS new_price,
    earlier.out_of_stock_bool AS old_out_of_stock,
    later.out_of_stock_bool AS new_out_of_stock,
    earlier.seller AS old_seller,
    later.seller AS new_seller
FROM earlier FULL JOIN later USING (ingestion_date, pid, previous_date)
WHERE change_type <> 'changed'
    OR old_price IS DISTINCT FROM new_price
    OR old_out_of_stock IS DISTINCT FROM new_out_of_stock
    OR old_seller IS DISTINCT FROM new_seller
