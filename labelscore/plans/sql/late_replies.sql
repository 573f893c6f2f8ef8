SELECT reply_id, run_id, case_id,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM model_replies
WHERE received_at IS NOT NULL
  AND epoch_us(received_at) - epoch_us(requested_at) > 3600000000
