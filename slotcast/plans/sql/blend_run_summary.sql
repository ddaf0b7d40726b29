WITH scores AS (
    SELECT list_position(w, 1) AS place, fold,
        if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM blend_errors
    WHERE list_max(w) = 1
    GROUP BY GROUPING SETS ((w, fold), (w))
)
SELECT ['boost_deep', 'boost_sampled', 'boost_fast', 'forest'][place] AS model_name,
    avg(r2) FILTER (fold IS NOT NULL) AS mean_r2, stddev_pop(r2) FILTER (fold IS NOT NULL) AS std_r2,
    max(r2) FILTER (fold IS NULL) AS oof_r2, (SELECT w FROM chosen_blend)[place] AS weight,
    (SELECT r2 FROM chosen_blend) AS final_r2, (SELECT greatest(0, 100 * r2) FROM chosen_blend) AS final_score,
    (SELECT count(*) FROM submission_template) AS submission_rows
FROM scores
GROUP BY place
