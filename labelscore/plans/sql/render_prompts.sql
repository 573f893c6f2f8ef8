SELECT r.pair_id, p.prompt_id,
       coalesce(p.system_prompt, '') AS system_prompt,
       list_reduce(
           list_zip(
               string_split_regex(p.user_prompt_template, '\{(?:radiologist_report|ai_report|num_conditions|case_id)\}'),
               list_prepend('', regexp_extract_all(p.user_prompt_template, '\{(radiologist_report|ai_report|num_conditions|case_id)\}', 1))
           ).list_transform(lambda x: CASE x[2]
                   WHEN 'radiologist_report' THEN coalesce(r.radiologist_report, '')
                   WHEN 'ai_report' THEN coalesce(r.ai_report, '')
                   WHEN 'num_conditions' THEN nv.n
                   WHEN 'case_id' THEN r.case_id
                   ELSE '' END || x[1]),
           lambda a, b: a || b
       ) AS user_prompt
FROM report_pairs r, prompt_configs p, (SELECT CAST(count(*) AS VARCHAR) AS n FROM finding_vocab) nv
