WITH vectors AS (
    SELECT is_train, row_id, demand, [if(isfinite(value), value, 0) FOR value IN raw] AS usual
    FROM (
        SELECT is_train, row_id, demand, list_value(*COLUMNS(* EXCLUDE (is_train, row_id, demand))) AS raw FROM features
    )
),
weathers AS (
    SELECT is_train, row_id, weather,
        (SELECT list(DISTINCT weather ORDER BY weather) FROM filled WHERE weather IS NOT NULL) AS vocabulary
    FROM filled
)
SELECT is_train, row_id, demand,
    usual[:48] || coalesce([if(entry = weather, 1, 0) FOR entry IN vocabulary], [])::DOUBLE[] || usual[53:] AS features
FROM vectors JOIN weathers USING (is_train, row_id)
