SELECT message_id, hour, minute, time_slot, if(hour IN (7, 8, 9, 17, 18, 19), 1, 0) AS is_rush_hour, day_of_week,
    lanes::BIGINT * if(large_vehicles = 'Allowed', 2, 1) AS road_capacity,
    CASE WHEN temperature > 30 THEN 3 WHEN temperature > 20 THEN 2 WHEN temperature > 10 THEN 1
         WHEN temperature <= 10 THEN 0 END AS temp_bin,
    CASE weather WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 2 WHEN 'Snowy' THEN 3 ELSE 1 END AS weather_severity
FROM messages
