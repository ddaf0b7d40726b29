SELECT is_train, row_id, COLUMNS(* EXCLUDE (is_train, row_id))::DOUBLE
FROM features
