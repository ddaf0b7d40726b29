SELECT row_id, fold
FROM readings
WHERE is_train = 1
