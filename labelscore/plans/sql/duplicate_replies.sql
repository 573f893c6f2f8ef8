SELECT run_id, case_id, count(*) AS copies, min(reply_id) AS first_reply_id,
       list_sort(list(reply_id)) AS reply_ids
FROM model_replies
WHERE reply IS NOT NULL
GROUP BY run_id, case_id, reply
HAVING count(*) >= 2
