SELECT frame_id, payload, strlen(payload) AS byte_count, is_json
FROM frame_messages
