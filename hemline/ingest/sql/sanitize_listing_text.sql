-- DuckDB: the raw rows without invisible characters, and how many each one lost.
WITH listings AS (
    SELECT
        *,
        concat(_id, pid, title, brand, category, sub_category, actual_price, selling_price,
            description, discount, average_rating, out_of_stock, seller, product_details,
            crawled_at, url, images) AS all_text
    FROM raw_listings
),
cleaned AS (
    SELECT
        regexp_replace(
            COLUMNS(['_id', 'pid', 'title', 'brand', 'description', 'all_text']),
            '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\x{200B}-\x{200D}\x{FEFF}\x{FFFD}]', '', 'g'
        ),
        upload_date,
        length(all_text) AS characters
    FROM listings
)
SELECT _id, pid, title, brand, description, upload_date,
    characters - length(all_text) AS removed_chars
FROM cleaned
