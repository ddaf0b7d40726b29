SELECT (10 * w[1])::INT AS tenths_boost_deep, (10 * w[2])::INT AS tenths_boost_sampled,
    (10 * w[3])::INT AS tenths_boost_fast, (10 * w[4])::INT AS tenths_forest,
    r2, row_number() OVER (ORDER BY round(r2, 12) DESC, w) = 1 AS is_best
FROM blend_scores
WHERE NOT is_average
