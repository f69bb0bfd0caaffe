-- The whole request topic from its start, values as text.
SELECT partition, "offset", "timestamp", decode(value) AS value FROM request_messages
