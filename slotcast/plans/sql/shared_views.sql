-- Views that several statements use. DuckDB evaluates only those that a statement refers to.
WITH all_rows AS (
    SELECT 'train' AS origin, 1 AS is_train, * FROM traffic_train
    UNION ALL BY NAME SELECT 'test' AS origin, 0 AS is_train, * FROM traffic_test
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS origin, * FROM traffic_feed
),
clock_parts AS (
    SELECT *, [
        CASE WHEN regexp_full_match(part, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(part) AS INT) END
        FOR part IN string_split(clock, ':') || ['0']
    ] AS parts
    FROM all_rows
),
prepared AS (
    SELECT * EXCLUDE (parts) REPLACE (
            CASE WHEN isfinite(demand) THEN demand END AS demand,
            CASE WHEN isfinite(temperature) THEN temperature END AS temperature
        ),
        CASE WHEN parts[2] IS NOT NULL THEN parts[1] END AS hour,
        CASE WHEN parts[1] IS NOT NULL THEN parts[2] END AS minute,
        CASE WHEN hour BETWEEN 0 AND 5 THEN 0 WHEN hour BETWEEN 6 AND 10 THEN 1
             WHEN hour BETWEEN 11 AND 15 THEN 2 WHEN hour BETWEEN 16 AND 20 THEN 3 ELSE 4 END AS time_slot,
        (day_no % 7 + 7) % 7 AS day_of_week,
        left(geohash, 4) AS prefix4,
        left(geohash, 5) AS prefix5,
        CAST(CAST('0x' || left(md5('42:' || row_id), 8) AS BIGINT) % 5 AS INT) AS fold
    FROM clock_parts
),
readings AS (SELECT * FROM prepared WHERE origin <> 'feed'),
labelled AS (SELECT * FROM prepared WHERE origin = 'train' AND demand IS NOT NULL),
messages AS (SELECT * FROM prepared WHERE origin = 'feed'),
current_readings AS (SELECT * FROM messages QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id)),
with_modes AS (
    SELECT * REPLACE (
        coalesce(road_type, (
            SELECT road_type FROM readings WHERE road_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS road_type,
        coalesce(weather, (
            SELECT weather FROM readings WHERE weather IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS weather
    )
    FROM prepared
),
filled AS (SELECT * FROM with_modes WHERE origin <> 'feed'),

-- Temperature: feed rows receive each level's median but never shape it.
level_1 AS (
    SELECT *, CASE WHEN hour IS NOT NULL AND weather IS NOT NULL THEN
        median(temperature) FILTER (origin <> 'feed') OVER (PARTITION BY geohash, hour, weather) END AS median_1
    FROM with_modes
),
level_2 AS (
    SELECT *, CASE WHEN hour IS NOT NULL AND weather IS NOT NULL THEN
        median(coalesce(temperature, median_1)) FILTER (origin <> 'feed') OVER (PARTITION BY hour, weather)
    END AS median_2
    FROM level_1
),
level_3 AS (
    SELECT *, CASE WHEN weather IS NOT NULL THEN
        median(coalesce(temperature, median_1, median_2)) FILTER (origin <> 'feed') OVER (PARTITION BY weather)
    END AS median_3
    FROM level_2
),
level_4 AS (
    SELECT *, median(coalesce(temperature, median_1, median_2, median_3)) FILTER (origin <> 'feed') OVER () AS median_4
    FROM level_3
),
with_temperature AS (
    SELECT * REPLACE (coalesce(temperature, median_1, median_2, median_3, median_4) AS temperature),
        CASE WHEN level_4.temperature IS NOT NULL THEN 0 WHEN median_1 IS NOT NULL THEN 1
             WHEN median_2 IS NOT NULL THEN 2 WHEN median_3 IS NOT NULL THEN 3
             WHEN median_4 IS NOT NULL THEN 4 END AS fill_level
    FROM level_4
),

-- The features, in the order of the feature tables.
key_texts AS (
    SELECT *, coalesce(hour::VARCHAR, 'nan') AS hour_text, coalesce(lanes::VARCHAR, 'nan') AS lanes_text,
        coalesce(road_type, 'nan') AS road_text, coalesce(weather, 'nan') AS weather_text,
        avg(demand) OVER () AS all_mean, median(demand) OVER () AS all_median, stddev(demand) OVER () AS all_std
    FROM with_temperature
    WHERE origin <> 'feed'
),
features AS (
    SELECT is_train, row_id, demand, day_no, lanes, temperature, hour, minute,
        60 * hour::BIGINT + minute AS minutes_since_midnight,
        round(sin(2 * pi() * (hour % 24) / 24), 12) AS hour_sin,
        round(cos(2 * pi() * (hour % 24) / 24), 12) AS hour_cos,
        round(sin(2 * pi() * (minute % 60) / 60), 12) AS minute_sin,
        round(cos(2 * pi() * (minute % 60) / 60), 12) AS minute_cos,
        time_slot,
        if(hour BETWEEN 6 AND 10, 1, 0) AS is_morning,
        if(hour BETWEEN 11 AND 15, 1, 0) AS is_afternoon,
        if(hour BETWEEN 16 AND 20, 1, 0) AS is_evening,
        if(hour >= 21 OR hour <= 5, 1, 0) AS is_night,
        if(hour IN (7, 8, 9, 17, 18, 19), 1, 0) AS is_rush_hour,
        floor(hour / 6)::INT AS quarter_of_day,
        day_of_week,
        if(day_of_week >= 5, 1, 0) AS is_weekend,
        round(sin(2 * pi() * day_of_week / 7), 12) AS dow_sin,
        round(cos(2 * pi() * day_of_week / 7), 12) AS dow_cos,
        (day_no::BIGINT - min(day_no) OVER ())
            / (max(day_no::BIGINT) OVER () - min(day_no) OVER () + 1) AS day_normalized,
        count(*) OVER geo AS geo_frequency,
        dense_rank() OVER (ORDER BY geohash) - 1 AS geohash_encoded,
        dense_rank() OVER (ORDER BY prefix4) - 1 AS geohash_prefix_4_enc,
        dense_rank() OVER (ORDER BY prefix5) - 1 AS geohash_prefix_5_enc,
        dense_rank() OVER (ORDER BY geohash || '_' || hour_text) - 1 AS geo_hour_encoded,
        dense_rank() OVER (ORDER BY geohash || '_' || time_slot) - 1 AS geo_timeslot_encoded,
        coalesce(avg(demand) OVER geo, all_mean) AS geo_demand_mean,
        coalesce(median(demand) OVER geo, all_median) AS geo_demand_median,
        if(count(demand) OVER geo = 1, 0, coalesce(stddev(demand) OVER geo, all_std)) AS geo_demand_std,
        count(demand) OVER geo AS geo_demand_count,
        coalesce(avg(demand) FILTER (hour IS NOT NULL) OVER geo_hour, geo_demand_mean) AS geo_hour_demand_mean,
        coalesce(median(demand) FILTER (hour IS NOT NULL) OVER geo_hour, geo_demand_median) AS geo_hour_demand_median,
        coalesce(avg(demand) OVER (PARTITION BY geohash, day_of_week), geo_demand_mean) AS geo_dow_demand_mean,
        if(road_type IS NULL, NULL, dense_rank() OVER (ORDER BY road_type) - 1) AS road_type_encoded,
        if(large_vehicles = 'Allowed', 1, 0) AS large_vehicles_binary,
        if(landmarks = 'Yes', 1, 0) AS landmarks_binary,
        lanes::BIGINT * (1 + large_vehicles_binary) AS road_capacity,
        lanes::BIGINT * landmarks_binary AS landmark_lane_interaction,
        lanes::BIGINT + large_vehicles_binary + landmarks_binary AS road_complexity,
        dense_rank() OVER (ORDER BY road_text || '_' || lanes_text) - 1 AS road_lanes_encoded,
        coalesce(avg(demand) FILTER (road_type IS NOT NULL) OVER road, all_mean) AS road_demand_mean,
        coalesce(stddev(demand) FILTER (road_type IS NOT NULL) OVER road, all_std) AS road_demand_std,
        CASE WHEN temperature > 30 THEN 3 WHEN temperature > 20 THEN 2 WHEN temperature > 10 THEN 1
             WHEN temperature <= 10 THEN 0 END AS temp_bin,
        CASE WHEN temperature < 10 THEN 0 WHEN temperature < 20 THEN 1 WHEN temperature < 30 THEN 2
             ELSE 3 END AS temp_category,
        temperature * temperature AS temp_squared,
        (temperature - avg(temperature) OVER ()) / (stddev(temperature) OVER () + 1e-8) AS temp_normalized,
        if(weather = 'Foggy', 1, 0) AS weather_foggy,
        if(weather = 'Rainy', 1, 0) AS weather_rainy,
        if(weather = 'Snowy', 1, 0) AS weather_snowy,
        if(weather = 'Sunny', 1, 0) AS weather_sunny,
        if(weather IS NULL, NULL, dense_rank() OVER (ORDER BY weather) - 1) AS weather_encoded,
        CASE weather WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 2 WHEN 'Snowy' THEN 3 ELSE 1 END AS weather_severity,
        if(weather IN ('Foggy', 'Rainy', 'Snowy'), 1, 0) AS is_bad_weather,
        coalesce(avg(demand) FILTER (weather IS NOT NULL) OVER sky, all_mean) AS weather_demand_mean,
        coalesce(stddev(demand) FILTER (weather IS NOT NULL) OVER sky, all_std) AS weather_demand_std,
        dense_rank() OVER (ORDER BY geohash || '_' || road_text) - 1 AS geo_road_encoded,
        dense_rank() OVER (ORDER BY geohash || '_' || weather_text) - 1 AS geo_weather_encoded,
        dense_rank() OVER (ORDER BY road_text || '_' || weather_text) - 1 AS road_weather_encoded,
        10 * road_type_encoded + lanes AS road_type_lanes,
        dense_rank() OVER (ORDER BY hour_text || '_' || weather_text) - 1 AS hour_weather_encoded,
        dense_rank() OVER (ORDER BY geohash || '_' || day_of_week) - 1 AS geo_dow_encoded,
        coalesce(avg(demand) FILTER (road_type IS NOT NULL) OVER (PARTITION BY geohash, road_type), all_mean)
            AS geo_road_demand_mean,
        coalesce(avg(demand) FILTER (weather IS NOT NULL) OVER (PARTITION BY geohash, weather), all_mean)
            AS geo_weather_demand_mean,
        coalesce(avg(demand) FILTER (hour IS NOT NULL AND weather IS NOT NULL)
            OVER (PARTITION BY hour, weather), all_mean) AS hour_weather_demand_mean,
        coalesce(avg(demand) FILTER (road_type IS NOT NULL AND weather IS NOT NULL)
            OVER (PARTITION BY road_type, weather), all_mean) AS road_weather_demand_mean,
        coalesce(avg(demand) FILTER (hour IS NOT NULL) OVER (PARTITION BY hour), all_mean) AS hour_demand_mean,
        coalesce(stddev(demand) FILTER (hour IS NOT NULL) OVER (PARTITION BY hour), all_std) AS hour_demand_std,
        coalesce(median(demand) FILTER (hour IS NOT NULL) OVER (PARTITION BY hour), all_median) AS hour_demand_median,
        coalesce(avg(demand) OVER (PARTITION BY time_slot), all_mean) AS timeslot_demand_mean,
        coalesce(median(demand) OVER (PARTITION BY time_slot), all_median) AS timeslot_demand_median,
        coalesce(avg(demand) OVER (PARTITION BY day_of_week), all_mean) AS dow_demand_mean,
        coalesce(median(demand) OVER (PARTITION BY day_of_week), all_median) AS dow_demand_median,
        coalesce(avg(demand) FILTER (lanes IS NOT NULL) OVER (PARTITION BY lanes), all_mean) AS lane_demand_mean
    FROM key_texts
    WINDOW geo AS (PARTITION BY geohash), geo_hour AS (PARTITION BY geohash, hour),
        road AS (PARTITION BY road_type), sky AS (PARTITION BY weather)
),

-- Baselines. A row of fold_fits holds what the fit that leaves out one fold knows about a reading.
baseline AS (
    SELECT *, if(origin = 'train', demand, NULL) AS label,
        avg(label) FILTER (hour IS NOT NULL) OVER (PARTITION BY geohash, hour) AS by_geo_hour,
        avg(label) OVER (PARTITION BY geohash) AS by_geo,
        coalesce(by_geo_hour, by_geo, avg(label) OVER ()) AS prediction,
        CASE WHEN by_geo_hour IS NOT NULL THEN 'geo_hour' WHEN by_geo IS NOT NULL THEN 'geo' ELSE 'all' END AS basis
    FROM prepared
),
fold_labels AS (
    SELECT *, if(fold <> left_out, demand, NULL) AS label FROM (SELECT *, unnest(range(5)) AS left_out FROM readings)
),
fold_fits AS (
    SELECT *,
        avg(label) OVER (PARTITION BY left_out) AS overall,
        avg(label) OVER (PARTITION BY left_out, geohash) AS geo,
        avg(label) OVER (PARTITION BY left_out, geohash, time_slot) AS geo_timeslot,
        avg(label) OVER (PARTITION BY left_out, geohash, day_of_week) AS geo_dow,
        avg(label) FILTER (hour IS NOT NULL) OVER (PARTITION BY left_out, geohash, hour) AS geo_hour,
        avg(label) FILTER (hour IS NOT NULL) OVER (PARTITION BY left_out, hour) AS hourly
    FROM fold_labels
),

-- Blending. Weights are lists in model order; every weighting is scored on the samples themselves.
scored_pairs AS (
    SELECT * FROM (SELECT DISTINCT * FROM blend_oof WHERE isfinite(prediction)) JOIN blend_labels USING (sample_id)
),
aligned AS (
    SELECT l.sample_id, l.fold, l.demand,
        max(prediction) FILTER (model_name = 'boost_deep') AS boost_deep,
        max(prediction) FILTER (model_name = 'boost_sampled') AS boost_sampled,
        max(prediction) FILTER (model_name = 'boost_fast') AS boost_fast,
        max(prediction) FILTER (model_name = 'forest') AS forest
    FROM blend_labels l LEFT JOIN scored_pairs USING (sample_id)
    GROUP BY ALL
),
complete AS (SELECT * FROM aligned WHERE boost_deep + boost_sampled + boost_fast + forest IS NOT NULL),
tenths AS (
    SELECT list([a / 10, b / 10, c / 10, (10 - a - b - c) / 10]) AS grid
    FROM (SELECT *, unnest(range(11 - a - b)) AS c FROM (SELECT a, unnest(range(11 - a)) AS b FROM range(11) t(a)))
),
blend_errors AS (
    SELECT *, w[1] * boost_deep + w[2] * boost_sampled + w[3] * boost_fast + w[4] * forest - demand AS error
    FROM (SELECT *, unnest((SELECT grid FROM tenths) || [[0.25, 0.25, 0.25, 0.25]]) AS w FROM complete)
),
blend_scores AS (
    SELECT w, w[1] = 0.25 AS is_average,
        if(min(demand) = max(demand), (max(abs(error)) < 1e-12)::INT, 1 - avg(error ** 2) / var_pop(demand)) AS r2
    FROM blend_errors
    GROUP BY w
),
chosen_blend AS (SELECT * FROM blend_scores ORDER BY round(r2, 12) DESC, is_average, w LIMIT 1),
test_predictions AS (SELECT DISTINCT * FROM blend_test WHERE isfinite(prediction))
