SELECT sheet_row_id, case_id, 'TP' AS outcome, True_Pos AS cell FROM scoring_sheets
UNION ALL SELECT sheet_row_id, case_id, 'TN', True_Neg FROM scoring_sheets
UNION ALL SELECT sheet_row_id, case_id, 'FP', False_Pos FROM scoring_sheets
UNION ALL SELECT sheet_row_id, case_id, 'FN', False_Neg FROM scoring_sheets
