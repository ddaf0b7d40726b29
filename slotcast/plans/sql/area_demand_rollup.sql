SELECT area_level, area, count(*) AS n_rows, count(DISTINCT geohash) AS n_cells,
    avg(demand) AS demand_mean, median(demand) AS demand_median
FROM (
    SELECT geohash, demand, unnest(['prefix4', 'prefix5', 'cell']) AS area_level,
        unnest([prefix4, prefix5, geohash]) AS area
    FROM labelled
)
GROUP BY ALL
