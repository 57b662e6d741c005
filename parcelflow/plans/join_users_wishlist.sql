-- Every (valid user line, valid wish line) pair with equal user id.
WITH users AS (
WITH parts AS (
    SELECT string_split(value, ',') AS p FROM user_lines
), fields AS (
    SELECT len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM parts
), typed AS (
    SELECT n, f2,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS id,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS age
    FROM fields
)
SELECT id, f2 AS name, age FROM typed
WHERE n >= 3 AND id > 0 AND f2 <> '' AND age > 0
), wishes AS (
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
)
SELECT w.user_id, u.name, u.age, w.product_id
FROM wishes w JOIN users u ON u.id = w.user_id
