WITH given AS (
    SELECT target_id, count(*)::INT AS n
    FROM test_predictions
    WHERE model_name IN ('boost_deep', 'boost_sampled', 'boost_fast', 'forest') AND fold BETWEEN 0 AND 4
    GROUP BY ALL
)
SELECT target_id, 'missing' AS problem, 0 AS n_predictions FROM submission_template ANTI JOIN given USING (target_id)
UNION ALL SELECT target_id, 'incomplete', n FROM given SEMI JOIN submission_template USING (target_id) WHERE n < 20
UNION ALL SELECT target_id, 'unwanted', n FROM given ANTI JOIN submission_template USING (target_id)
