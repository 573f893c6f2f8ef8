WITH sides AS (
    SELECT clinic_id, 'truth' AS side, radiologist_report AS text FROM report_pairs
    UNION ALL
    SELECT clinic_id, 'ai' AS side, ai_report AS text FROM report_pairs
), stripped AS (
    SELECT clinic_id, side, text,
           regexp_replace(text,
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g') AS st
    FROM sides
)
SELECT clinic_id, side,
       count(*) AS rows,
       count(*) FILTER (WHERE text IS NULL) AS nulls,
       count(*) FILTER (WHERE st = '') AS empties,
       count(*) FILTER (WHERE lower(st) = 'nan') AS placeholders,
       count(*) FILTER (WHERE length(text) > 4000) AS long,
       CAST(max(length(text)) AS INTEGER) AS max_chars
FROM stripped
GROUP BY clinic_id, side
