SELECT session_id,
       min(received_at) AS first_frame_at,
       max(received_at) AS last_frame_at,
       count(*) AS frames,
       sum(strlen(payload))::BIGINT AS byte_count,
       count(*) FILTER (NOT is_json) AS invalid_frames,
       count(*) FILTER (msg_type = '0') AS trade_frames,
       max(received_at) FILTER (msg_type = '0') AS last_trade_at
FROM (SELECT DISTINCT ON (frame_id) * FROM frame_messages)
GROUP BY session_id
