-- Valid wish lines: >= 2 comma fields, both strict 32-bit integers > 0.
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM wish_lines
), fields AS (
    SELECT len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM parts
), typed AS (
    SELECT n,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS user_id,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS product_id
    FROM fields
)
SELECT user_id, product_id FROM typed WHERE n >= 2 AND user_id > 0 AND product_id > 0
