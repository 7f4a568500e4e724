SELECT record_id, market, fsym, tsym, trade_id, arrived_at
FROM topic_messages
WHERE msg_type = '0' AND market || fsym || tsym IS NOT NULL
WINDOW copies AS (PARTITION BY market, fsym, tsym, trade_id ORDER BY arrived_at, record_id)
QUALIFY trade_id IS NULL
    OR coalesce(arrived_at > lag(arrived_at) OVER copies + INTERVAL 300 SECOND, true)
