SELECT * EXCLUDE (not_whole, unreadable) FROM {{delivered_records}}
