WITH r AS (
    SELECT m.* FROM model_replies m JOIN scoring_runs s ON m.run_id = s.run_id
    WHERE s.status <> 'finished'
), g AS (
    SELECT run_id, case_id, count(*) AS attempts,
           count(*) FILTER (WHERE error IS NULL AND reply IS NOT NULL) AS answered,
           CAST(max(attempt) + 1 AS INTEGER) AS next_attempt
    FROM r GROUP BY run_id, case_id
), l AS (
    SELECT run_id, case_id, error AS last_error FROM (
        SELECT run_id, case_id, error,
               row_number() OVER (PARTITION BY run_id, case_id ORDER BY requested_at DESC, reply_id DESC) AS rn
        FROM r
    ) WHERE rn = 1
)
SELECT g.run_id, g.case_id, g.attempts, l.last_error, g.next_attempt
FROM g JOIN l ON g.run_id = l.run_id AND g.case_id = l.case_id
WHERE g.answered = 0
