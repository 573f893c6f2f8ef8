-- Cleaned tokens naming no vocabulary condition, with cell and sheet-row counts.
SELECT token, CAST(count(*) AS BIGINT) AS cells, CAST(count(DISTINCT sheet_row_id) AS BIGINT) AS sheet_rows
FROM (SELECT sheet_row_id, outcome, unnest(tokens) AS token FROM {{clean_label_lists}})
WHERE token NOT IN (SELECT lower(condition) FROM finding_vocab)
GROUP BY token
