-- Rejected lines of the three files with the first failing rule.
WITH u AS (
    SELECT value, string_split(value, ',') AS p FROM user_lines
), uf AS (
    SELECT value, len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM u
), pr AS (
    SELECT value, string_split(value, ',') AS p FROM product_lines
), pf AS (
    SELECT value, len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM pr
), w AS (
    SELECT value, string_split(value, ',') AS p FROM wish_lines
), wf AS (
    SELECT value, len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
    FROM w
), three AS (
    SELECT 'users' AS source, value, n, f2,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS i1,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS i2
    FROM uf
    UNION ALL
    SELECT 'products', value, n, f2,
           CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END
    FROM pf
), judged AS (
    SELECT source, value,
           CASE WHEN n < 3 THEN 'too_few_fields'
                WHEN i1 IS NULL OR i2 IS NULL THEN 'bad_integer'
                WHEN f2 = '' THEN 'empty_name'
                WHEN i1 <= 0 OR i2 <= 0 THEN 'not_positive' END AS reason
    FROM three
    UNION ALL
    SELECT 'wishlist', value,
           CASE WHEN n < 2 THEN 'too_few_fields'
                WHEN NOT coalesce(regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS INTEGER) IS NOT NULL, false)
                  OR NOT coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false)
                  THEN 'bad_integer'
                WHEN TRY_CAST(f1 AS INTEGER) <= 0 OR TRY_CAST(f2 AS INTEGER) <= 0 THEN 'not_positive' END
    FROM wf
)
SELECT source, value, reason FROM judged WHERE reason IS NOT NULL
