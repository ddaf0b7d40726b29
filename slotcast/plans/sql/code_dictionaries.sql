WITH keyed AS (
    SELECT unnest([
        ['geo', geohash], ['prefix4', prefix4], ['prefix5', prefix5], ['road', road_type], ['weather', weather],
        ['geo_hour', geohash || '_' || hour_text], ['geo_timeslot', geohash || '_' || time_slot],
        ['geo_road', geohash || '_' || road_text], ['geo_weather', geohash || '_' || weather_text],
        ['geo_dow', geohash || '_' || day_of_week], ['road_lanes', road_text || '_' || lanes_text],
        ['road_weather', road_text || '_' || weather_text], ['hour_weather', hour_text || '_' || weather_text]
    ]) AS k
    FROM key_texts
)
SELECT dictionary, entry, row_number() OVER (PARTITION BY dictionary ORDER BY entry) - 1 AS code, n_rows
FROM (SELECT k[1] AS dictionary, k[2] AS entry, count(*) AS n_rows FROM keyed WHERE entry IS NOT NULL GROUP BY ALL)
