-- The version that each alias names now.
SELECT DISTINCT ON (alias_name) alias_name, model_version
FROM alias_moves ORDER BY alias_name, moved_at DESC, move_id DESC
