SELECT is_train, row_id, geo_road_encoded, geo_weather_encoded, road_weather_encoded, hour_weather_encoded,
    geo_dow_encoded
FROM features
