SELECT is_train, row_id, weather_foggy, weather_rainy, weather_snowy, weather_sunny, weather_encoded,
    weather_severity, is_bad_weather, weather_demand_mean, weather_demand_std
FROM features
