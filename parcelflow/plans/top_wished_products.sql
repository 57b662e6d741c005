-- The 20 most wished-for products, ties broken by the smaller id.
WITH popularity AS (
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
), products AS (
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
),
names AS (
    SELECT id, first(name ORDER BY name, quantity) AS name,
           first(quantity ORDER BY name, quantity) AS quantity
    FROM products GROUP BY id
), matched AS (
    SELECT p.id, CAST(count(*) AS BIGINT) AS total_wished
    FROM wishes w JOIN users u ON u.id = w.user_id JOIN products p ON p.id = w.product_id
    GROUP BY p.id
)
SELECT m.id, n.name, n.quantity, m.total_wished FROM matched m JOIN names n ON n.id = m.id
)
SELECT CAST(row_number() OVER (ORDER BY total_wished DESC, id) AS INTEGER) AS rank,
       id, name, quantity, total_wished
FROM popularity ORDER BY total_wished DESC, id LIMIT 20
