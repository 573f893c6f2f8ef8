WITH reported AS (SELECT DISTINCT clinic_id, case_id FROM report_pairs),
     sheeted AS (SELECT DISTINCT case_id FROM scoring_sheets WHERE case_id IS NOT NULL),
     known AS (SELECT DISTINCT case_id FROM report_pairs),
     c AS (
         SELECT r.clinic_id, count(*) AS cases, count(s.case_id) AS sheeted_cases
         FROM reported r LEFT JOIN sheeted s ON r.case_id = s.case_id
         GROUP BY r.clinic_id
     ),
     o AS (
         SELECT sh.clinic_id, count(*) FILTER (WHERE k.case_id IS NULL) AS orphan_sheet_rows
         FROM scoring_sheets sh LEFT JOIN known k ON sh.case_id = k.case_id
         GROUP BY sh.clinic_id
     )
SELECT coalesce(c.clinic_id, o.clinic_id) AS clinic_id,
       CAST(coalesce(c.cases, 0) AS BIGINT) AS cases,
       CAST(coalesce(c.sheeted_cases, 0) AS BIGINT) AS sheeted_cases,
       CAST(coalesce(o.orphan_sheet_rows, 0) AS BIGINT) AS orphan_sheet_rows
FROM c FULL JOIN o ON c.clinic_id = o.clinic_id
