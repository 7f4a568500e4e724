SELECT channel,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT frame_id) AS frames,
       max(received_at) AS last_frame_at,
       CASE WHEN NOT regexp_full_match(channel, '[^~]+(~[^~]+){3}') THEN 'malformed'
            WHEN sessions = 0 THEN 'unrequested'
            WHEN frames = 0 THEN 'idle'
            ELSE 'live' END AS status
FROM (
    SELECT channel, session_id FROM requested_channels
    UNION ALL BY NAME
    SELECT channel, frame_id, received_at FROM frame_messages
)
WHERE channel IS NOT NULL
GROUP BY channel
