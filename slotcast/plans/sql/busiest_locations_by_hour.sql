SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY round(avg(demand), 12) DESC, geohash))::INT AS rank_no,
    geohash, count(*) AS n_rows, avg(demand) AS demand_mean
FROM labelled
WHERE hour BETWEEN 0 AND 23
GROUP BY hour, geohash
QUALIFY rank_no <= 10
