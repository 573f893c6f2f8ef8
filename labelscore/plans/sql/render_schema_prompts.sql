-- render_prompts with the fixed reply-shape description appended.
SELECT pair_id, prompt_id, system_prompt,
       user_prompt || chr(10) || chr(10) || 'Answer with a single JSON object and nothing else, shaped as '
           || '{"case_id": "<case id>", "conditions": {"<condition name>": '
           || '{"classification": "TP" | "FN" | "TN" | "FP"}}}, '
           || 'with one entry for every condition.' AS user_prompt
FROM {{render_prompts}}
