WITH landed AS (
    SELECT payload,
           min(frame_id) AS first_frame_id,
           min(received_at) AS first_received_at,
           count(DISTINCT frame_id) AS frames
    FROM feed_frames
    GROUP BY payload
),
relayed AS (
    SELECT * FROM topic_records WHERE arrived_at >= (SELECT min(received_at) FROM feed_frames)
)
SELECT first_frame_id, first_received_at, frames,
       count(record_id) AS record_count,
       CASE WHEN record_count < frames THEN 'lost' ELSE 'doubled' END AS status
FROM landed LEFT JOIN relayed USING (payload)
GROUP BY first_frame_id, first_received_at, frames
HAVING record_count <> frames
