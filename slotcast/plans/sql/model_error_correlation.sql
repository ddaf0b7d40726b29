SELECT model_a, model_b, count(*) AS n_samples,
    if(min(error_a) < max(error_a) AND min(error_b) < max(error_b), corr(error_a, error_b), NULL) AS error_correlation,
    if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS average_r2
FROM (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.demand,
        a.prediction - a.demand AS error_a, b.prediction - a.demand AS error_b,
        (a.prediction + b.prediction) / 2 - a.demand AS error
    FROM scored_pairs a JOIN scored_pairs b ON a.sample_id = b.sample_id AND a.model_name < b.model_name
)
GROUP BY ALL
