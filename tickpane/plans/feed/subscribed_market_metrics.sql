WITH kept AS (
    SELECT market, received_at, volume
    FROM frame_messages AS frame
    WHERE is_buy AND market <> '' AND EXISTS (
        SELECT 1 FROM requested_channels AS request
        WHERE request.session_id = frame.session_id AND request.channel = frame.channel
            AND request.sent_at <= frame.received_at
    )
    QUALIFY row_number() OVER (
        PARTITION BY market, fsym, tsym, trade_id, CASE WHEN trade_id IS NULL THEN frame_id END
        ORDER BY frame_id
    ) = 1
)
SELECT market,
       time_bucket(INTERVAL 5 SECOND, received_at) + to_seconds(reach) AS window_end,
       count(*) AS buys,
       (sum(volume) // count(*))::BIGINT AS avg_volume
FROM kept, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY ALL
