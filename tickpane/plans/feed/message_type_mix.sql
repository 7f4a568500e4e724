SELECT date_trunc('minute', arrived_at) AS minute_start,
       msg_type,
       count(*) AS record_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS byte_count,
       record_count / sum(record_count) OVER (PARTITION BY minute_start) AS record_share
FROM topic_messages
GROUP BY minute_start, msg_type
