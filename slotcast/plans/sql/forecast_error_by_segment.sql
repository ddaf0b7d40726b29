SELECT column_name, category, count(*) AS n_rows, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT unnest(['weather', 'road_type', 'lanes']) AS column_name,
        unnest([weather, road_type, lanes::VARCHAR]) AS category,
        coalesce(geo_hour, geo, overall, 0) - demand AS error
    FROM fold_fits
    WHERE fold = left_out AND demand IS NOT NULL
)
WHERE category IS NOT NULL
GROUP BY ALL
