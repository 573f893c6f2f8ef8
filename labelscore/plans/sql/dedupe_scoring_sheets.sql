SELECT source_file, row_number, sheet_row_id, case_id, clinic_id,
       True_Pos, True_Neg, False_Pos, False_Neg, loaded_at, loads
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY source_file, row_number) AS loads,
           row_number() OVER (PARTITION BY source_file, row_number
                              ORDER BY loaded_at DESC, sheet_row_id DESC) AS rn
    FROM scoring_sheets
)
WHERE rn = 1
