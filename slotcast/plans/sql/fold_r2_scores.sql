SELECT model_name, fold, count(*) AS n_samples,
    if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
FROM (SELECT *, prediction - demand AS error FROM scored_pairs)
GROUP BY ALL
