WITH fitted AS (
    SELECT features.*, geohash, prefix5, road_type, weather FROM features JOIN filled USING (is_train, row_id)
)
SELECT message_id,
    (SELECT count(*) FROM fitted f WHERE f.geohash = m.geohash) AS geo_frequency,
    (SELECT max(geohash_encoded) FROM fitted f WHERE f.geohash = m.geohash) AS geohash_encoded,
    (SELECT max(geohash_prefix_5_enc) FROM fitted f WHERE f.prefix5 = m.prefix5) AS geohash_prefix_5_enc,
    (SELECT max(geo_hour_encoded) FROM fitted f WHERE f.geohash = m.geohash AND f.hour IS NOT DISTINCT FROM m.hour)
        AS geo_hour_encoded,
    (SELECT max(road_type_encoded) FROM fitted f WHERE f.road_type = m.road_type) AS road_type_encoded,
    (SELECT max(weather_encoded) FROM fitted f WHERE f.weather = m.weather) AS weather_encoded
FROM with_modes m
WHERE origin = 'feed'
