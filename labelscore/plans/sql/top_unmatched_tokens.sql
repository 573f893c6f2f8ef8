-- The twenty most frequent unmatched tokens, ties by token in code-point order.
SELECT CAST(row_number() OVER (ORDER BY cells DESC, token) AS INTEGER) AS rank, token, cells
FROM {{unmatched_label_tokens}}
ORDER BY rank
LIMIT 20
