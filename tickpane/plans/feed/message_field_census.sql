WITH trades AS (
    SELECT market, payload, arrived_at, count(*) OVER (PARTITION BY market) AS market_trades
    FROM topic_messages
    WHERE msg_type = '0'
)
SELECT market,
       field_name,
       value_type AS json_type,
       count(*) AS trades,
       count(*) / min(market_trades) AS coverage,
       min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen,
       field_name IN ('TYPE', 'M', 'FSYM', 'TSYM', 'F', 'ID', 'TS', 'Q', 'P', 'TOTAL', 'RTS',
                      'CCSEQ', 'TSNS', 'RTSNS') AS documented
FROM trades JOIN members USING (payload)
GROUP BY market, field_name, value_type
