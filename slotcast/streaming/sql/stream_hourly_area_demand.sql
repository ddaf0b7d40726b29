SELECT prefix5 AS area, day_no, hour, count(*) AS n_readings, avg(demand) AS demand_mean, max(demand) AS demand_max
FROM current_readings
WHERE demand IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY ALL
