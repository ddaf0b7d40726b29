SELECT is_train, row_id, geo_demand_mean, geo_demand_median, geo_demand_std, geo_demand_count, geo_hour_demand_mean,
    geo_hour_demand_median, geo_dow_demand_mean
FROM features
