SELECT fsym, tsym,
       make_timestamp((ts // 60 * 60 + reach) * 1000000) AS window_end,
       count(*) AS trades,
       sum(qty) AS qty_sum,
       sum(qty * price) / sum(qty) AS vwap,
       min(price) AS low_price,
       max(price) AS high_price
FROM priced_trades, unnest(range(60, 301, 60)) AS reaches(reach)
GROUP BY ALL
