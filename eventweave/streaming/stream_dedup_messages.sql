-- The smallest message_id of every distinct message body.
SELECT min(message_id) AS message_id, value FROM event_messages GROUP BY value
