WITH counts AS (
    SELECT make_timestamp((ts // 60 * 60 + reach) * 1000000) AS window_end, fsym, tsym,
           count(*) AS trades
    FROM archive, unnest(range(60, 301, 60)) AS reaches(reach)
    WHERE msg_type = '0' AND fsym || tsym IS NOT NULL AND has_ts
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (same_window ORDER BY trades DESC, fsym, tsym)::INTEGER AS place,
       fsym, tsym, trades,
       trades / sum(trades) OVER same_window AS trade_share
FROM counts
WINDOW same_window AS (PARTITION BY window_end)
QUALIFY place <= 5
