SELECT record_id, market, fsym, tsym, flags, trade_id, qty, price, total, ccseq,
       CASE WHEN ts BETWEEN 1 AND 4000000000
            THEN make_timestamp(ts * 1000000 + tsns // 1000) END AS traded_at,
       CASE WHEN rts BETWEEN 1 AND 4000000000
            THEN make_timestamp(rts * 1000000 + rtsns // 1000) END AS received_at
FROM topic_messages
WHERE msg_type = '0'
