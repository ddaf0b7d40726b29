WITH placed AS (
    SELECT min(x) OVER () AS lo, max(x) OVER () AS hi,
        if(hi = lo, 0, least(49, floor(50 * (x - lo) / (hi - lo)))) AS bin
    FROM (SELECT demand AS x FROM labelled)
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, (SELECT count(*) FROM placed WHERE bin = bin_no) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin_no FROM (SELECT DISTINCT lo, hi FROM placed))
