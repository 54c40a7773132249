-- DuckDB: each brand spelling with the commonest one that has the same letters and digits.
WITH spellings AS (
    SELECT
        brand,
        regexp_replace(lower(brand), '[^\p{L}\p{Nd}]', '', 'g') AS match_key,
        count(*) AS row_count
    FROM raw_listings
    GROUP BY brand
)
SELECT
    *,
    count(*) OVER (PARTITION BY match_key) AS spelling_count,
    first_value(brand) OVER (PARTITION BY match_key ORDER BY row_count DESC, brand)
        AS canonical_brand
FROM spellings
WHERE match_key <> ''
