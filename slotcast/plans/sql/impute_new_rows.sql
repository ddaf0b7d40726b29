SELECT message_id, road_type, weather, temperature, fill_level
FROM with_temperature
WHERE origin = 'feed'
