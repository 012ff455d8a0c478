SELECT * EXCLUDE cache_status FROM {{linked_predictions}}
