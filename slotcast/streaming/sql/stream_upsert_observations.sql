SELECT DISTINCT row_id, message_id, * EXCLUDE (row_id, message_id, received_at)
FROM traffic_feed
QUALIFY message_id = max(message_id) OVER (PARTITION BY row_id)
