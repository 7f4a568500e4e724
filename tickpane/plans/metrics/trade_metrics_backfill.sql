SELECT metric_key,
       make_timestamp((ts // 5 * 5 + reach) * 1000000) AS window_end,
       CASE metric_key
           WHEN 'BTC-USD-SELL'
           THEN coalesce(sum(volume) FILTER (is_buy) // count_if(is_buy), 0)::DOUBLE
           ELSE greatest(max(price) FILTER (is_buy), 0)
       END AS metric_value
FROM topic_messages, metric_reaches
WHERE reason IS NULL AND ts BETWEEN 1 AND 4000000000
GROUP BY metric_key, window_end
