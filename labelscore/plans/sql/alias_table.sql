SELECT a.alias, a.condition, lower(a.condition) AS condition_key, v.ordinal
FROM finding_aliases a
LEFT JOIN finding_vocab v ON a.condition = v.condition
