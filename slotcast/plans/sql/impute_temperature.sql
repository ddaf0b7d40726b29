SELECT is_train, row_id, temperature, fill_level
FROM with_temperature
WHERE origin <> 'feed'
