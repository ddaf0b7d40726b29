SELECT sample_id, fold, demand, boost_deep, boost_sampled, boost_fast, forest
FROM aligned
