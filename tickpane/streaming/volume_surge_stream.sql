WITH buys AS (
    SELECT arrived_at, if(total BETWEEN 0 AND 1e12, volume, 0) AS bought
    FROM topic_messages
    WHERE is_buy
)
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) + to_seconds(reach) AS window_end,
       (sum(bought) FILTER (reach <= 10))::BIGINT AS short_volume,
       sum(bought)::BIGINT AS long_volume,
       count(*) AS long_buys
FROM buys, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY window_end
HAVING long_buys >= 5 AND 10 * short_volume > long_volume
