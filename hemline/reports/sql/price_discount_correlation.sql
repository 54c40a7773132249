-- DuckDB: discount ratio against list price in each category.
WITH pairs AS (
    SELECT
        lower(trim(category, ' ')) AS category_norm,
        actual_price_num AS x,
        (actual_price_num - selling_price_num) / actual_price_num AS y
    FROM bronze_listings
    WHERE actual_price_num > 0 AND selling_price_num IS NOT NULL
),
fits AS (
    SELECT
        category_norm,
        count(*) AS pair_count,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN [corr(y, x), regr_slope(y, x), regr_intercept(y, x)] END AS fit
    FROM pairs
    GROUP BY category_norm
)
SELECT category_norm, pair_count, fit[1] AS correlation, fit[2] AS slope, fit[3] AS intercept
FROM fits
