WITH scores AS (
    SELECT model_name, fold, count(*) AS n,
        if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM (SELECT *, prediction - demand AS error FROM scored_pairs)
    GROUP BY GROUPING SETS ((model_name, fold), (model_name))
),
per_model AS (
    SELECT model_name, max(n) AS n_samples, avg(r2) FILTER (fold IS NOT NULL) AS mean_r2,
        stddev_pop(r2) FILTER (fold IS NOT NULL) AS std_r2, max(r2) FILTER (fold IS NULL) AS oof_r2
    FROM scores
    GROUP BY ALL
)
SELECT *, greatest(0, 100 * oof_r2) AS score,
    row_number() OVER (
        ORDER BY round(oof_r2, 12) DESC,
            list_position(['boost_deep', 'boost_sampled', 'boost_fast', 'forest'], model_name) NULLS LAST, model_name
    ) = 1 AS is_best
FROM per_model
