-- The added row of nulls keeps all pairs when there are no train rows.
WITH cells AS (
    SELECT row_id, unnest(range(6)) AS place,
        unnest(['demand', 'day_no', 'hour', 'minute', 'lanes', 'temperature']) AS name,
        unnest([demand, day_no, hour, minute, lanes, temperature]) AS value
    FROM (SELECT * FROM readings WHERE is_train = 1 UNION ALL BY NAME SELECT NULL AS row_id)
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_rows,
    if(
        count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
            AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1,
        corr(a.value, b.value), NULL
    ) AS correlation
FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.place < b.place
GROUP BY ALL
