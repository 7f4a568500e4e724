WITH closes AS (
    SELECT market, fsym, tsym,
           make_timestamp(ts * 1000000)::DATE AS trade_date,
           ts // 300 AS period,
           arg_max(price, trade_order) AS close_price
    FROM priced_trades
    GROUP BY ALL
),
moves AS (
    SELECT *,
           ln(close_price / lag(close_price) OVER so_far) AS log_return,
           1 - close_price / max(close_price) OVER so_far AS drawdown
    FROM closes
    WINDOW so_far AS (PARTITION BY market, fsym, tsym, trade_date ORDER BY period)
)
SELECT market, fsym, tsym, trade_date,
       count(*) AS closes,
       sqrt(sum(log_return * log_return)) AS volatility,
       max(drawdown) AS max_drawdown
FROM moves
GROUP BY ALL
HAVING count(*) >= 2
