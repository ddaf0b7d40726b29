WITH merged AS (
    SELECT geohash, demand FROM current_readings WHERE demand IS NOT NULL
    UNION ALL SELECT geohash, demand FROM labelled ANTI JOIN traffic_feed USING (row_id)
)
SELECT geohash, count(*) AS geo_demand_count, avg(demand) AS geo_demand_mean, median(demand) AS geo_demand_median,
    coalesce(stddev(demand), 0) AS geo_demand_std,
    (SELECT avg(demand) FROM labelled WHERE labelled.geohash = merged.geohash) AS previous_mean
FROM merged
GROUP BY geohash
