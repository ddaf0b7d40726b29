SELECT side, column_name, count(row_id) - count(value) AS n_missing,
    100 * n_missing / nullif(count(row_id), 0) AS missing_percent, count(DISTINCT value) AS n_distinct
FROM (
    SELECT side, row_id,
        unnest([
            'row_id', 'geohash', 'day_no', 'clock', 'demand', 'road_type',
            'lanes', 'large_vehicles', 'landmarks', 'temperature', 'weather'
        ]) AS column_name,
        unnest([
            row_id::VARCHAR, geohash, day_no::VARCHAR, clock, if(demand = 0, '0', demand::VARCHAR), road_type,
            lanes::VARCHAR, large_vehicles, landmarks, if(temperature = 0, '0', temperature::VARCHAR), weather
        ]) AS value
    FROM (SELECT unnest(['train', 'test']) AS side) LEFT JOIN readings ON side = origin
)
WHERE side = 'train' OR column_name <> 'demand'
GROUP BY side, column_name
