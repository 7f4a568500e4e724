WITH emitted AS (
    SELECT metric_key,
           time_bucket(INTERVAL 5 SECOND, received_at) + to_seconds(reach) AS window_end,
           CASE metric_key
               WHEN 'BTC-USD-SELL'
               THEN coalesce(sum(volume) FILTER (is_buy) // count_if(is_buy), 0)::DOUBLE
               ELSE greatest(max(price) FILTER (is_buy), 0)
           END AS metric_value
    FROM frame_messages, metric_reaches
    WHERE defect IS NULL
    GROUP BY metric_key, window_end
)
SELECT metric_key,
       max(window_end) AS window_end,
       arg_max(metric_value, window_end) AS metric_value,
       count(*) AS window_count,
       max(metric_value) AS peak_value
FROM emitted
GROUP BY metric_key
