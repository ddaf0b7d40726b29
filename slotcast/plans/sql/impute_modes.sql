SELECT is_train, row_id, filled.road_type, filled.weather,
    filled.road_type IS DISTINCT FROM readings.road_type AS road_type_filled,
    filled.weather IS DISTINCT FROM readings.weather AS weather_filled
FROM filled JOIN readings USING (is_train, row_id)
