WITH polls AS (
    SELECT DISTINCT metric_key, date_trunc('minute', written_at) + to_minutes(later) AS polled_at
    FROM store_writes, unnest(range(0, 31)) AS minutes(later)
),
states AS (
    SELECT *, max(window_end) OVER (PARTITION BY metric_key ORDER BY written_at) AS newest_window
    FROM store_writes
    QUALIFY row_number() OVER (PARTITION BY metric_key, written_at ORDER BY write_id DESC) = 1
)
SELECT polls.metric_key, polled_at, metric_value, window_end,
       coalesce(newest_window > window_end, false) AS is_regressed
FROM polls ASOF JOIN states ON polls.metric_key = states.metric_key AND polled_at >= written_at
WHERE polled_at < written_at + INTERVAL 30 MINUTE
