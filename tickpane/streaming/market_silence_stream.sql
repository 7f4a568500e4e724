WITH pauses AS (
    SELECT market,
           arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY market ORDER BY arrived_at) AS resumed_at,
           (SELECT max(arrived_at) FROM topic_records) AS newest
    FROM topic_messages
    WHERE msg_type = '0' AND market IS NOT NULL
)
SELECT market, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_from)) / 1e6 AS silent_s
FROM pauses
WHERE silent_s > 120
