-- DuckDB: discounts that gained five points or more while the selling price did not fall.
WITH priced AS (
    SELECT *, (actual_price_num - selling_price_num) / actual_price_num AS ratio
    FROM bronze_listings
    WHERE pid IS NOT NULL AND actual_price_num > 0 AND selling_price_num > 0
)
SELECT
    later.pid,
    later.ingestion_date,
    later.seller,
    earlier.actual_price_num AS old_list_price,
    later.actual_price_num AS new_list_price,
    earlier.selling_price_num AS old_price,
    later.selling_price_num AS new_price,
    earlier.ratio AS old_discount_ratio,
    later.ratio AS new_discount_ratio
FROM priced AS later
ASOF JOIN priced AS earlier
    ON later.pid = earlier.pid AND later.ingestion_date > earlier.ingestion_date
WHERE later.selling_price_num >= earlier.selling_price_num
    AND later.actual_price_num <= 5 * earlier.actual_price_num
    AND round(later.ratio - greatest(earlier.ratio, 0), 6) >= 0.05
