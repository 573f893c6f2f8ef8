SELECT pair_id, case_id, radiologist_report AS truth_text, ai_report AS predicted_text
FROM report_pairs
