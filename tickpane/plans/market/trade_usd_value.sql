WITH rates AS (
    SELECT fsym AS asset, ts, row_id, price
    FROM priced_trades
    WHERE tsym = 'USD' AND fsym <> 'USD'
    QUALIFY row_number() OVER (PARTITION BY fsym, ts ORDER BY trade_order DESC) = 1
)
SELECT trade.row_id,
       CASE WHEN trade.ts - rate.ts <= 3600 THEN rate.row_id END AS rate_row_id,
       CASE WHEN tsym = 'USD' THEN 1 WHEN rate_row_id IS NOT NULL THEN rate.price END AS usd_rate,
       qty * trade.price * usd_rate AS usd_value
FROM priced_trades AS trade
ASOF LEFT JOIN rates AS rate ON rate.asset = trade.tsym AND trade.ts >= rate.ts
