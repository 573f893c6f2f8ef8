SELECT ordinal, condition, lower(condition) AS key
FROM finding_vocab
