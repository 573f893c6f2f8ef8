SELECT prompt_id,
       coalesce(system_prompt, '') AS system_prompt,
       user_prompt_template,
       model_config.model AS model,
       model_config.temperature AS temperature,
       model_config.response_format AS response_format
FROM prompt_configs
