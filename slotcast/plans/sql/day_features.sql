SELECT is_train, row_id, day_no, day_of_week, is_weekend, dow_sin, dow_cos, day_normalized
FROM features
