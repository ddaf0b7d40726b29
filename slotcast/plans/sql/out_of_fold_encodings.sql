SELECT row_id, fold,
    coalesce(avg(label) OVER geo, avg(label) OVER fit) AS geo_demand_mean,
    coalesce(median(label) OVER geo, median(label) OVER fit) AS geo_demand_median,
    if(count(label) OVER geo = 1, 0, coalesce(stddev(label) OVER geo, stddev(label) OVER fit)) AS geo_demand_std,
    count(label) OVER geo AS geo_demand_count,
    coalesce(avg(label) FILTER (hour IS NOT NULL) OVER geo_hour, geo_demand_mean) AS geo_hour_demand_mean,
    coalesce(median(label) FILTER (hour IS NOT NULL) OVER geo_hour, geo_demand_median) AS geo_hour_demand_median
FROM fold_labels
WHERE is_train = 1
WINDOW fit AS (PARTITION BY left_out), geo AS (PARTITION BY left_out, geohash),
    geo_hour AS (PARTITION BY left_out, geohash, hour)
QUALIFY fold = left_out
