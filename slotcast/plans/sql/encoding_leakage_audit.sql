WITH own AS (
    SELECT *, avg(demand) OVER (PARTITION BY geohash) AS own_geo,
        avg(demand) FILTER (hour IS NOT NULL) OVER (PARTITION BY geohash, hour) AS own_geo_hour,
        avg(demand) OVER (PARTITION BY geohash, day_of_week) AS own_geo_dow
    FROM fold_fits
    WHERE fold = left_out AND demand IS NOT NULL
),
errors AS (
    SELECT demand, unnest(['geo', 'geo_hour', 'geo_dow']) AS grouping_name,
        coalesce(unnest([own_geo, own_geo_hour, own_geo_dow]), own_geo) - demand AS inside,
        coalesce(unnest([geo, geo_hour, geo_dow]), geo, overall, 0) - demand AS outside
    FROM own
    UNION ALL BY NAME SELECT unnest(['geo', 'geo_hour', 'geo_dow']) AS grouping_name
)
SELECT grouping_name, count(demand) AS n_rows,
    if(min(demand) = max(demand), (max(abs(inside)) < 1e-12)::INT, 1 - avg(inside ** 2) / var_pop(demand))
        AS in_sample_r2,
    if(min(demand) = max(demand), (max(abs(outside)) < 1e-12)::INT, 1 - avg(outside ** 2) / var_pop(demand))
        AS out_of_fold_r2
FROM errors
GROUP BY ALL
