SELECT row_id, market, fsym, tsym, trade_id, ts, qty, price, count(*) OVER same_trade AS copies
FROM trade_history
WHERE msg_type = '0'
WINDOW same_trade AS (
    PARTITION BY market, fsym, tsym, trade_id,
        CASE WHEN market || fsym || tsym || trade_id IS NULL THEN row_id END
)
QUALIFY row_number() OVER (same_trade ORDER BY rts NULLS LAST, row_id) = 1
