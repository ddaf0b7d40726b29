WITH errors AS (
    SELECT day_no, demand, count(*) OVER everywhere AS n_history,
        coalesce(
            avg(demand) FILTER (hour IS NOT NULL) OVER same_hour,
            avg(demand) OVER same_cell,
            avg(demand) OVER everywhere
        ) - demand AS error
    FROM labelled
    WINDOW everywhere AS (ORDER BY day_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        same_cell AS (PARTITION BY geohash ORDER BY day_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        same_hour AS (PARTITION BY geohash, hour ORDER BY day_no RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT day_no, count(*) AS n_rows, n_history,
    if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2,
    greatest(0, 100 * r2) AS score
FROM errors
WHERE n_history > 0
GROUP BY day_no, n_history
