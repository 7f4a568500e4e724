WITH periods AS (
    SELECT fsym, tsym,
           make_timestamp(ts // 300 * 300 * 1000000) AS period_start,
           sum(if(flags IN ('2', '10'), qty, 0)) AS buy_qty,
           sum(if(flags IN ('1', '9'), qty, 0)) AS sell_qty,
           sum(if(flags IN ('1', '2', '9', '10'), 0, qty)) AS other_qty
    FROM priced_trades
    GROUP BY ALL
)
SELECT *,
       buy_qty / nullif(buy_qty + sell_qty, 0) AS buy_share,
       sum(buy_qty) OVER so_far / nullif(sum(buy_qty + sell_qty) OVER so_far, 0) AS day_buy_share
FROM periods
WINDOW so_far AS (PARTITION BY fsym, tsym, period_start::DATE ORDER BY period_start)
