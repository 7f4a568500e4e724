WITH sided AS (
    SELECT if(flags IN ('9', '10', '12'), [tsym, fsym], [fsym, tsym]) AS pair,
           CASE WHEN flags IN ('1', '9') THEN 'SELL'
                WHEN flags IN ('2', '10') THEN 'BUY'
                WHEN flags IN ('4', '12') THEN 'UNKNOWN' END AS side,
           date_trunc('minute', arrived_at) + to_minutes(unnest(range(1, 6))) AS window_end,
           volume, price
    FROM topic_messages
    WHERE msg_type = '0' AND fsym IS NOT NULL AND tsym IS NOT NULL
)
SELECT pair[1] AS fsym, pair[2] AS tsym, side, window_end,
       count(*) AS trades,
       (sum(volume) // count(*))::BIGINT AS avg_volume,
       greatest(max(price), 0) AS max_price
FROM sided
WHERE side IS NOT NULL
GROUP BY ALL
