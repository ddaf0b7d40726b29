SELECT target_id, model_name, count(*)::INT AS n_folds, avg(prediction) AS prediction
FROM test_predictions
GROUP BY ALL
