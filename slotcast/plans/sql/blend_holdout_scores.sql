WITH scores AS (
    SELECT held_out, fold = held_out AS is_own, w, count(*) AS n,
        if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM (SELECT *, unnest((SELECT list(DISTINCT fold) FROM complete)) AS held_out FROM blend_errors WHERE w[1] <> 0.25)
    GROUP BY ALL
)
SELECT held_out AS fold, own.n AS n_samples,
    w[1] AS w_boost_deep, w[2] AS w_boost_sampled, w[3] AS w_boost_fast, w[4] AS w_forest,
    tuning.r2 AS tuning_r2, own.r2 AS holdout_r2
FROM scores own JOIN scores tuning USING (held_out, w)
WHERE own.is_own AND NOT tuning.is_own
QUALIFY row_number() OVER (PARTITION BY held_out ORDER BY round(tuning.r2, 12) DESC, w) = 1
