WITH trades AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS trade_date, qty * price AS quote_volume
    FROM priced_trades
)
SELECT trade_date, fsym, tsym,
       row_number() OVER (pair_day ORDER BY quote_volume DESC, row_id)::INTEGER AS place,
       row_id, market, quote_volume,
       quote_volume / sum(quote_volume) OVER pair_day AS volume_share
FROM trades
WINDOW pair_day AS (PARTITION BY trade_date, fsym, tsym)
QUALIFY place <= 10
