WITH weights AS (
    SELECT target_id, unnest(['boost_deep', 'boost_sampled', 'boost_fast', 'forest']) AS model_name,
        unnest(coalesce((SELECT w FROM chosen_blend), [0.25, 0.25, 0.25, 0.25])) AS weight
    FROM submission_template
),
averaged AS (SELECT target_id, model_name, avg(prediction) AS prediction FROM test_predictions GROUP BY ALL)
SELECT target_id, if(count(prediction) = count(*), greatest(0, sum(weight * prediction)), NULL) AS demand
FROM weights LEFT JOIN averaged USING (target_id, model_name)
WHERE weight > 0
GROUP BY ALL
