WITH boxed AS (
    SELECT weather, demand, quantile_cont(demand, 0.25) OVER w AS q1, quantile_cont(demand, 0.5) OVER w AS q2,
        quantile_cont(demand, 0.75) OVER w AS q3,
        demand BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS within_fences
    FROM labelled
    WHERE weather IS NOT NULL
    WINDOW w AS (PARTITION BY weather)
)
SELECT weather, count(*) AS n_rows, q1, q2, q3, min(demand) FILTER (within_fences) AS whisker_low,
    max(demand) FILTER (within_fences) AS whisker_high, count(*) FILTER (NOT within_fences) AS n_outliers
FROM boxed
GROUP BY ALL
