-- Valid product lines as typed rows: >= 3 comma fields, edges stripped of
-- U+0000..U+0020, id and quantity strict 32-bit integers > 0, non-empty name.
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM product_lines
), fields AS (
    SELECT len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM parts
), typed AS (
    SELECT n, f2,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS id,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS quantity
    FROM fields
)
SELECT id, f2 AS name, quantity FROM typed
WHERE n >= 3 AND id > 0 AND f2 <> '' AND quantity > 0
