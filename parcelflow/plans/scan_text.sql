-- Every line of the four line files, unchanged, with its file's name.
SELECT 'user_lines' AS source, value FROM user_lines
UNION ALL SELECT 'product_lines', value FROM product_lines
UNION ALL SELECT 'wish_lines', value FROM wish_lines
UNION ALL SELECT 'roster_lines', value FROM roster_lines
