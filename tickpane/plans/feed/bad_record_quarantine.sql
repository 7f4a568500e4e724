SELECT record_id, partition_no, offset_no, reason, payload
FROM topic_messages
WHERE reason IS NOT NULL
