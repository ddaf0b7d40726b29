WITH finalists AS (
    (SELECT 1 AS place, 'weighted' AS candidate, w, r2 FROM blend_scores WHERE NOT is_average
        ORDER BY round(r2, 12) DESC, w LIMIT 1)
    UNION ALL (SELECT 2, 'average', w, r2 FROM blend_scores WHERE is_average)
    UNION ALL (SELECT 3, 'single', w, r2 FROM blend_scores WHERE list_max(w) = 1
        ORDER BY round(r2, 12) DESC, w DESC LIMIT 1)
)
SELECT candidate, w[1] AS w_boost_deep, w[2] AS w_boost_sampled, w[3] AS w_boost_fast, w[4] AS w_forest,
    r2, greatest(0, 100 * r2) AS score, row_number() OVER (ORDER BY round(r2, 12) DESC, place) = 1 AS is_chosen
FROM finalists
