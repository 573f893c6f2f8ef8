-- Manual matrix over each workbook row once (its latest load), every
-- vocabulary condition included; fractions are 0 when undefined.
WITH v AS (
    SELECT * FROM {{manual_verdicts}}
    WHERE sheet_row_id IN (SELECT sheet_row_id FROM {{dedupe_scoring_sheets}})
),
c AS (
    SELECT f.ordinal, f.condition,
           CAST(count(*) FILTER (WHERE v.outcome = 'TP') AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE v.outcome = 'FN') AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE v.outcome = 'TN') AS BIGINT) AS tn,
           CAST(count(*) FILTER (WHERE v.outcome = 'FP') AS BIGINT) AS fp
    FROM finding_vocab f LEFT JOIN v ON v.ordinal = f.ordinal
    GROUP BY f.ordinal, f.condition
)
SELECT ordinal, condition AS "Condition",
       tp AS "tp_Positive", fn AS "fn_Positive", tn AS "tn_Positive", fp AS "fp_Positive",
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS "Sensitivity",
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS "Specificity",
       tp + fn + tn + fp AS "Check",
       tp + fn AS "Positive Ground Truth",
       tn + fp AS "Negative Ground Truth",
       tp + fn + tn + fp AS "Ground Truth Check",
       CASE WHEN tp + fn + tn + fp > 0 THEN (tp + tn) / (tp + fn + tn + fp) ELSE 0.0 END AS "Radiologist Agreement Rate"
FROM c
