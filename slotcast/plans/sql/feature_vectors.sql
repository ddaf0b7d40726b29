SELECT is_train, row_id, demand, [if(isfinite(value), value, 0) FOR value IN raw] AS features
FROM (SELECT is_train, row_id, demand, list_value(*COLUMNS(* EXCLUDE (is_train, row_id, demand))) AS raw FROM features)
