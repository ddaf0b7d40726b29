SELECT is_train, row_id, hour_demand_mean, hour_demand_std, hour_demand_median, timeslot_demand_mean,
    timeslot_demand_median, dow_demand_mean, dow_demand_median, lane_demand_mean
FROM features
