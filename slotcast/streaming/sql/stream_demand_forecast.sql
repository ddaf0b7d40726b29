SELECT message_id, row_id, prediction, basis
FROM baseline
WHERE origin = 'feed'
