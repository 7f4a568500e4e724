SELECT market, fsym, tsym, trade_id,
       count(*) AS copies,
       count(DISTINCT (flags, ts, qty, price)) AS versions,
       min(rts) AS first_rts,
       max(rts) AS last_rts,
       count(*) FILTER (regexp_full_match(trade_id, ts || '[0-9]{3}')) > 0 AS clock_made
FROM instrument_trades
WHERE trade_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
