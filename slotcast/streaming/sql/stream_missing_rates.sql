SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS n_messages,
    count(*) - count(road_type) AS n_no_road_type, count(*) - count(weather) AS n_no_weather,
    count(*) - count(temperature) AS n_no_temperature, count(*) - count(demand) AS n_no_demand,
    count(*) - count(hour) AS n_bad_clocks
FROM messages
GROUP BY ALL
