SELECT market, fsym, tsym, record_id,
       price AS last_price,
       make_timestamp(ts * 1000000 + tsns // 1000) AS traded_at,
       count(*) OVER instrument AS trades
FROM topic_messages
WHERE msg_type = '0' AND market || fsym || tsym IS NOT NULL
    AND price BETWEEN 1e-15 AND 1e15 AND ts BETWEEN 1 AND 4000000000
WINDOW instrument AS (PARTITION BY market, fsym, tsym)
QUALIFY row_number() OVER (instrument ORDER BY ts DESC, tsns DESC, record_id DESC) = 1
