WITH keyed AS (
    SELECT is_train, demand, geohash, unnest([
        ['geo', ''], ['geo_hour', hour::VARCHAR], ['geo_dow', day_of_week::VARCHAR],
        ['geo_road', road_type], ['geo_weather', weather]
    ]) AS k
    FROM filled
),
per_key AS (
    SELECT k[1] AS grouping_name, if(k[2] IS NULL, 0, count(demand)) AS n_labels, count_if(is_train = 0) AS n_test
    FROM keyed
    GROUP BY k, geohash
    UNION ALL SELECT unnest(['geo', 'geo_hour', 'geo_dow', 'geo_road', 'geo_weather']), 0, 0
)
SELECT grouping_name, count(*) FILTER (n_labels > 0) AS n_keys, count(*) FILTER (n_labels = 1) AS n_single_keys,
    sum(if(n_labels = 0, n_test, 0))::BIGINT AS n_test_unmatched,
    n_test_unmatched / nullif(sum(n_test), 0) AS unmatched_share
FROM per_key
GROUP BY grouping_name
