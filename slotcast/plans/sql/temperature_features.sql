SELECT is_train, row_id, temperature, temp_bin, temp_category, temp_squared, temp_normalized
FROM features
