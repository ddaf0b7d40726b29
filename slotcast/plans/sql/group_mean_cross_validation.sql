SELECT row_id, fold, demand,
    coalesce(geo_hour, overall) AS by_geo_hour, coalesce(geo_timeslot, overall) AS by_geo_timeslot,
    coalesce(geo, overall) AS by_geo, coalesce(hourly, overall) AS by_hour
FROM fold_fits
WHERE fold = left_out AND demand IS NOT NULL
