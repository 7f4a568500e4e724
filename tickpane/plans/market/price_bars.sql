SELECT market, fsym, tsym,
       date_trunc('minute', make_timestamp(ts * 1000000)) AS bar_start,
       arg_min(price, trade_order) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       arg_max(price, trade_order) AS close_price,
       count(*) AS trades,
       sum(qty) AS base_volume,
       sum(qty * price) AS quote_volume
FROM priced_trades
GROUP BY ALL
