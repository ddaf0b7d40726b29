WITH keyed AS (
    SELECT demand, unnest([
        ['all', '', ''], ['geo', geohash, ''], ['geo_hour', geohash, hour::VARCHAR],
        ['geo_dow', geohash, day_of_week::VARCHAR], ['geo_road', geohash, road_type], ['geo_weather', geohash, weather],
        ['road', road_type, ''], ['weather', weather, ''], ['hour_weather', hour::VARCHAR, weather],
        ['road_weather', road_type, weather], ['hour', hour::VARCHAR, ''], ['timeslot', time_slot::VARCHAR, ''],
        ['dow', day_of_week::VARCHAR, ''], ['lanes', lanes::VARCHAR, '']
    ]) AS k
    FROM filled
    WHERE demand IS NOT NULL
)
SELECT k[1] AS grouping_name, k[2] AS key_1, k[3] AS key_2, count(*) AS n_labels,
    avg(demand) AS demand_mean, median(demand) AS demand_median, stddev(demand) AS demand_std
FROM keyed
WHERE k[2] IS NOT NULL AND k[3] IS NOT NULL
GROUP BY ALL
