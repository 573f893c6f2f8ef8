-- Cleaned token list of every outcome cell.  Strip removes the 29 characters
-- Python's str.strip() removes (Unicode white space and U+001C..U+001F).
WITH cells AS (
    SELECT sheet_row_id, 'TP' AS outcome, True_Pos AS cell FROM scoring_sheets
    UNION ALL SELECT sheet_row_id, 'TN', True_Neg FROM scoring_sheets
    UNION ALL SELECT sheet_row_id, 'FP', False_Pos FROM scoring_sheets
    UNION ALL SELECT sheet_row_id, 'FN', False_Neg FROM scoring_sheets
),
pieces AS (
    SELECT sheet_row_id, outcome,
           string_split_regex(lower(regexp_replace(cell,
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g')), '[,;|/\\\n\r&]| and ') AS p
    FROM cells WHERE cell IS NOT NULL
),
tokens AS (
    SELECT sheet_row_id, outcome, pos,
           regexp_replace(replace(piece, '  ', ' '),
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g') AS token
    FROM (SELECT sheet_row_id, outcome, unnest(p) AS piece, unnest(range(1, len(p) + 1)) AS pos FROM pieces)
),
resolved AS (
    SELECT t.sheet_row_id, t.outcome, min(t.pos) AS pos, coalesce(lower(a.condition), t.token) AS token
    FROM tokens t LEFT JOIN finding_aliases a ON a.alias = t.token
    WHERE t.token <> ''
    GROUP BY ALL
)
SELECT c.sheet_row_id, c.outcome,
       coalesce((SELECT list(r.token ORDER BY r.pos) FROM resolved r
                 WHERE r.sheet_row_id = c.sheet_row_id AND r.outcome = c.outcome), []::VARCHAR[]) AS tokens
FROM cells c
