-- The 20 most frequent quoted names, ties by name.
WITH counts AS (
    SELECT name, CAST(count(*) AS BIGINT) AS total_number
    FROM (SELECT split_part(value, '"', 2) AS name FROM roster_lines)
    WHERE name <> '' GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY total_number DESC, name) AS INTEGER) AS rank, name, total_number
FROM counts ORDER BY total_number DESC, name LIMIT 20
