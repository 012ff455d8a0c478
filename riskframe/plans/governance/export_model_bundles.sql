SELECT alias_name, aliases.model_version,
       CASE WHEN known.model_version IS NULL THEN 'no_bundle'
            WHEN sound.model_version IS NULL THEN 'no_input_contract' ELSE 'exported' END AS status,
       sound.run_id, model, if(status = 'exported', coalesce(sound.threshold, 0.5), NULL) AS threshold,
       len(sound.input_fields)::INT AS n_inputs, len(sound.terms)::INT AS n_terms
FROM {{current_aliases}} aliases
LEFT JOIN model_bundles known ON known.model_version = aliases.model_version
LEFT JOIN model_bundles sound ON sound.model_version = aliases.model_version
                             AND sound.input_fields IS NOT NULL
LEFT JOIN training_runs ON training_runs.run_id = sound.run_id
