-- DuckDB: brand names that chains of single edits connect, by transitive closure.
WITH RECURSIVE names AS (
    SELECT lower(trim(brand, ' ')) AS name, count(*) AS row_count
    FROM bronze_listings
    WHERE trim(brand, ' ') <> ''
    GROUP BY ALL
),
spelled AS (
    SELECT name, unnest(generate_series(1, length(name))) AS place
    FROM names WHERE length(name) >= 5
),
shortened AS (
    SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest FROM spelled
),
edits AS (
    SELECT a.name AS one, b.name AS other
    FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT a.name, b.name FROM shortened AS a JOIN spelled AS b ON a.rest = b.name
),
links AS (
    SELECT one, other FROM edits UNION SELECT other, one FROM edits
),
reach (name, reached) AS (
    SELECT name, name FROM names
    UNION
    SELECT name, other FROM reach JOIN links ON reached = one
)
SELECT
    own.name AS brand_norm,
    own.row_count,
    first(member.name ORDER BY member.row_count DESC, member.name) AS canonical_brand,
    count(*) AS group_names,
    sum(member.row_count)::BIGINT AS group_rows
FROM names AS own
JOIN reach USING (name)
JOIN names AS member ON member.name = reached
GROUP BY ALL
