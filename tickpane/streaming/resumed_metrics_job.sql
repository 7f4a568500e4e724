WITH positions AS (
    SELECT partition_no, next_offset
    FROM group_commits
    WHERE group_name = 'test'
    QUALIFY row_number() OVER (
        PARTITION BY partition_no ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)
SELECT metric_key,
       time_bucket(INTERVAL 5 SECOND, arrived_at) + to_seconds(reach) AS window_end,
       count(*) AS messages,
       CASE metric_key
           WHEN 'BTC-USD-SELL'
           THEN coalesce(sum(volume) FILTER (is_buy) // count_if(is_buy), 0)::DOUBLE
           ELSE greatest(max(price) FILTER (is_buy), 0)
       END AS metric_value
FROM topic_messages JOIN positions USING (partition_no), metric_reaches
WHERE reason IS NULL AND offset_no >= next_offset
GROUP BY metric_key, window_end
