WITH learned AS (
    SELECT is_train, row_id, fold, left_out, demand,
        [coalesce(mean, overall) FOR mean IN [geo_hour, geo_timeslot, geo, hourly]] AS p
    FROM fold_fits
),
errors AS (
    SELECT w, demand, w[1] * p[1] + w[2] * p[2] + w[3] * p[3] + w[4] * p[4] - demand AS error
    FROM (
        SELECT *, unnest((SELECT grid FROM tenths) || [[0.25, 0.25, 0.25, 0.25]]) AS w
        FROM learned
        WHERE fold = left_out AND demand IS NOT NULL AND p[1] IS NOT NULL
    )
),
best AS (
    SELECT w, if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM errors
    GROUP BY w
    ORDER BY round(r2, 12) DESC, w[1] = 0.25, w
    LIMIT 1
),
blended AS (
    SELECT row_id, avg(w[1] * p[1] + w[2] * p[2] + w[3] * p[3] + w[4] * p[4]) AS forecast
    FROM (SELECT *, coalesce((SELECT w FROM best), [0.25, 0.25, 0.25, 0.25]) AS w FROM learned WHERE is_train = 0)
    GROUP BY row_id
)
SELECT row_id, if(forecast < 0, 0, forecast) AS demand
FROM blended
