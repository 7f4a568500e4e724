SELECT frame_id, session_id, channel, min(sent_at) AS subscribed_at, payload
FROM frame_messages JOIN requested_channels USING (session_id, channel)
WHERE sent_at <= received_at AND regexp_full_match(channel, '[^~]+(~[^~]+){3}')
GROUP BY ALL
