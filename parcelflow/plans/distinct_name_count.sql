-- Number of distinct, exactly-compared quoted names.
SELECT CAST(count(DISTINCT name) AS BIGINT) AS names
FROM (SELECT split_part(value, '"', 2) AS name FROM roster_lines) WHERE name <> ''
