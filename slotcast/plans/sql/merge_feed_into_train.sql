SELECT DISTINCT * EXCLUDE (message_id, received_at),
    if(row_id IN (SELECT row_id FROM traffic_train), 'updated', 'inserted') AS outcome
FROM traffic_feed
QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM traffic_train ANTI JOIN traffic_feed USING (row_id)
