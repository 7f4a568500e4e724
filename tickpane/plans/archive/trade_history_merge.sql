WITH versions AS (
    SELECT market, fsym, tsym, trade_id, flags, ts, qty, price, total, rts,
           'history' AS origin, row_id AS source_id
    FROM trade_history WHERE msg_type = '0'
    UNION ALL
    SELECT market, fsym, tsym, trade_id, flags, ts, qty, price, total, rts, 'topic', record_id
    FROM topic_messages WHERE msg_type = '0'
)
SELECT * EXCLUDE (source_id)
FROM versions
WHERE market || fsym || tsym || trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, fsym, tsym, trade_id
    ORDER BY rts DESC NULLS LAST, origin = 'topic' DESC, source_id DESC
) = 1
