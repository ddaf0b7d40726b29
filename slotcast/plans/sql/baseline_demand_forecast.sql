SELECT row_id, geohash, hour, prediction, basis
FROM baseline
WHERE origin = 'test'
