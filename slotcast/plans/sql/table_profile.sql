SELECT side, count(row_id) AS n_rows, count(DISTINCT geohash) AS n_geohashes,
    count(row_id) FILTER (hour IS NULL) AS n_bad_clocks, count(DISTINCT hour || ':' || minute) AS n_times,
    min(day_no) AS min_day, max(day_no) AS max_day, min(hour) AS min_hour, max(hour) AS max_hour,
    min(minute) AS min_minute, max(minute) AS max_minute
FROM (SELECT unnest(['train', 'test', 'all']) AS side)
LEFT JOIN (SELECT *, unnest([origin, 'all']) AS side FROM readings) USING (side)
GROUP BY side
