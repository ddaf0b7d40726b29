WITH errors AS (
    SELECT day_no, demand, coalesce(prediction, 0) - demand AS error
    FROM baseline SEMI JOIN current_readings USING (message_id) ANTI JOIN traffic_train USING (row_id)
    WHERE demand IS NOT NULL
)
SELECT day_no, count(*) AS n_readings,
    if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2,
    greatest(0, 100 * r2) AS score
FROM errors
GROUP BY day_no
