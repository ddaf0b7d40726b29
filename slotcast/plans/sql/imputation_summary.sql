SELECT column_name, coalesce(source, 'missing') AS source, count(*) AS n_rows
FROM (
    SELECT unnest(['road_type', 'weather', 'temperature']) AS column_name,
        unnest([
            CASE WHEN raw.road_type IS NOT NULL THEN 'present' WHEN done.road_type IS NOT NULL THEN 'mode' END,
            CASE WHEN raw.weather IS NOT NULL THEN 'present' WHEN done.weather IS NOT NULL THEN 'mode' END,
            ['present', 'geo_hour_weather_median', 'hour_weather_median', 'weather_median', 'overall_median']
                [fill_level + 1]
        ]) AS source
    FROM readings raw JOIN with_temperature done USING (is_train, row_id)
)
GROUP BY ALL
