WITH slotted AS (
    SELECT geohash, day_no,
        CASE WHEN hour BETWEEN 0 AND 23 AND minute IN (0, 15, 30, 45) THEN hour || ':' || minute END AS slot,
        count(*) OVER (PARTITION BY geohash, day_no, hour, minute) AS n_alike
    FROM readings
)
SELECT geohash, day_no, count(*) AS n_rows, count(DISTINCT slot)::INT AS n_slots, count(*) - count(slot) AS n_off_slot,
    (count(DISTINCT slot) FILTER (n_alike > 1))::INT AS n_shared_slots
FROM slotted
GROUP BY ALL
