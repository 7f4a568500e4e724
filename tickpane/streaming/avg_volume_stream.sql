SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) + to_seconds(reach) AS window_end,
       count(*) AS messages,
       count(*) FILTER (is_buy) AS buys,
       coalesce(sum(volume) FILTER (is_buy) // buys, 0)::BIGINT AS avg_volume,
       '(BTC-USD-SELL,' || avg_volume || ')' AS line
FROM topic_messages, unnest(range(5, 301, 5)) AS reaches(reach)
WHERE reason IS NULL
GROUP BY window_end
