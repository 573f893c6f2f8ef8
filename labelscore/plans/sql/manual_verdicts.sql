-- One row per sheet row, outcome and vocabulary condition named in that cell.
SELECT s.sheet_row_id, s.case_id, v.ordinal, v.condition, l.outcome
FROM (SELECT sheet_row_id, outcome, unnest(tokens) AS token FROM {{clean_label_lists}}) l
JOIN scoring_sheets s ON s.sheet_row_id = l.sheet_row_id
JOIN finding_vocab v ON lower(v.condition) = l.token
