SELECT is_train, row_id, hour, minute, minutes_since_midnight, hour_sin, hour_cos, minute_sin, minute_cos,
    time_slot, is_morning, is_afternoon, is_evening, is_night, is_rush_hour, quarter_of_day
FROM features
