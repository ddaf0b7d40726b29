WITH averaged AS (
    SELECT target_id, model_name, avg(prediction) AS prediction
    FROM test_predictions
    WHERE model_name IN ('boost_deep', 'boost_sampled', 'boost_fast', 'forest')
    GROUP BY ALL
)
SELECT target_id, if(count(prediction) = 4, greatest(0, avg(prediction)), NULL) AS demand
FROM submission_template LEFT JOIN averaged USING (target_id)
GROUP BY target_id
