SELECT is_train, row_id, weather, coalesce([if(entry = weather, 1, 0) FOR entry IN vocabulary], []) AS one_hot
FROM (
    SELECT *, (SELECT list(DISTINCT weather ORDER BY weather) FROM filled WHERE weather IS NOT NULL) AS vocabulary
    FROM filled
)
