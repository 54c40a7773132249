-- DuckDB: a chained like-for-like price index per category.
WITH loads AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM bronze_listings
    GROUP BY ingestion_date
),
links AS (
    SELECT
        lower(trim(later.category, ' ')) AS category_norm,
        loads.ingestion_date,
        count(earlier.pid) AS matched_products,
        coalesce(exp(avg(ln(later.selling_price_num / earlier.selling_price_num))), 1) AS link
    FROM loads
    JOIN bronze_listings AS later USING (ingestion_date)
    LEFT JOIN bronze_listings AS earlier
        ON earlier.pid = later.pid AND earlier.ingestion_date = previous_date
        AND earlier.selling_price_num > 0 AND later.selling_price_num > 0
        AND earlier.selling_price_num <= 5 * later.selling_price_num
        AND later.selling_price_num <= 5 * earlier.selling_price_num
    GROUP BY ALL
)
SELECT
    *,
    100 * product(link) OVER (PARTITION BY category_norm ORDER BY ingestion_date) AS price_index
FROM links
