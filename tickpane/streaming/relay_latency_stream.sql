SELECT frame_id, session_id, record_id, epoch_us(arrived_at) - epoch_us(received_at) AS delay_us
FROM feed_frames AS frame
LEFT JOIN topic_records AS record
    ON record.payload = frame.payload
    AND arrived_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY arrived_at, record_id) = 1
