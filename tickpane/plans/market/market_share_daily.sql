SELECT make_timestamp(ts * 1000000)::DATE AS trade_date, fsym, tsym, market,
       count(*) AS trades,
       sum(qty) AS qty_sum,
       qty_sum / sum(qty_sum) OVER (PARTITION BY trade_date, fsym, tsym) AS qty_share,
       rank() OVER (PARTITION BY trade_date, fsym, tsym ORDER BY trades DESC)::INTEGER AS place
FROM priced_trades
GROUP BY trade_date, fsym, tsym, market
