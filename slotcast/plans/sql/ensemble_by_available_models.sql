WITH model_sets AS (
    SELECT [mask & bit > 0 FOR bit IN [1, 2, 4, 8]] AS used, bit_count(mask) AS size FROM range(1, 16) t(mask)
),
twentieths AS (
    SELECT list([a, b, c, 20 - a - b - c]) AS grid
    FROM (SELECT *, unnest(range(21 - a - b)) AS c FROM (SELECT a, unnest(range(21 - a)) AS b FROM range(21) t(a)))
),
weightings AS (
    SELECT used, if(size = 1, 'single', 'weighted') AS choice, [share / 20 FOR share IN shares] AS w
    FROM (SELECT *, unnest((SELECT grid FROM twentieths)) AS shares FROM model_sets)
    WHERE list_bool_and([(used[i] OR shares[i] = 0) AND (size < 4 OR shares[i] % 2 = 0) FOR i IN [1, 2, 3, 4]])
    UNION ALL SELECT used, 'average', [is_used::INT / size FOR is_used IN used] FROM model_sets
),
scores AS (
    SELECT w, if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM (
        SELECT *, w[1] * boost_deep + w[2] * boost_sampled + w[3] * boost_fast + w[4] * forest - demand AS error
        FROM (SELECT *, unnest((SELECT list(DISTINCT w) FROM weightings)) AS w FROM complete)
    )
    GROUP BY w
)
SELECT array_to_string(list_where(['boost_deep', 'boost_sampled', 'boost_fast', 'forest'], used), '+') AS models,
    choice, if(used[1], w[1], NULL) AS w_boost_deep, if(used[2], w[2], NULL) AS w_boost_sampled,
    if(used[3], w[3], NULL) AS w_boost_fast, if(used[4], w[4], NULL) AS w_forest, r2
FROM weightings JOIN scores USING (w)
QUALIFY row_number() OVER (PARTITION BY used ORDER BY round(r2, 12) DESC, choice = 'average', w) = 1
