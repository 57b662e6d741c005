-- Text between the first double quote and the next one (or the line end).
SELECT name FROM (SELECT split_part(value, '"', 2) AS name FROM roster_lines) WHERE name <> ''
