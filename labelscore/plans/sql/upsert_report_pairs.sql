SELECT case_id, pair_id, clinic_id, study_ts, received_at,
       radiologist_report AS truth_text, ai_report AS predicted_text,
       submissions, first_received_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, pair_id DESC) AS rn,
           count(*) OVER (PARTITION BY case_id) AS submissions,
           min(received_at) OVER (PARTITION BY case_id) AS first_received_at
    FROM report_pairs
)
WHERE rn = 1
