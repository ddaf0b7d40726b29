SELECT geohash, count(*) AS n_labels, avg(demand) AS demand_mean, coalesce(stddev(demand), 0) AS demand_std
FROM current_readings
WHERE demand IS NOT NULL
GROUP BY ALL
