-- Lines per exactly-compared name, most frequent first, ties by name.
SELECT name, CAST(count(*) AS BIGINT) AS total_number
FROM (SELECT split_part(value, '"', 2) AS name FROM roster_lines)
WHERE name <> ''
GROUP BY name ORDER BY total_number DESC, name
