SELECT is_train, row_id, lanes, road_type_encoded, large_vehicles_binary, landmarks_binary, road_capacity,
    landmark_lane_interaction, road_complexity, road_lanes_encoded, road_type_lanes, road_demand_mean,
    road_demand_std
FROM features
