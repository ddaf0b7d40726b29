SELECT column_name, category, count(*) AS n_rows, avg(demand) AS demand_mean
FROM (
    SELECT demand, unnest(['road_type', 'lanes', 'large_vehicles', 'landmarks']) AS column_name,
        unnest([road_type, lanes::VARCHAR, large_vehicles, landmarks]) AS category
    FROM labelled
)
WHERE category IS NOT NULL
GROUP BY ALL
