SELECT * FROM {{application_scores}}
WHERE model_version = (SELECT model_version FROM {{current_aliases}} WHERE alias_name = 'production')
