SELECT is_train, row_id, geo_road_demand_mean, geo_weather_demand_mean, hour_weather_demand_mean,
    road_weather_demand_mean
FROM features
