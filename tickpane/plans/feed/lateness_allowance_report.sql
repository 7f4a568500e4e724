WITH trades AS (
    SELECT max(ts) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - ts AS lateness
    FROM topic_messages
    WHERE msg_type = '0' AND ts BETWEEN 1 AND 4000000000
),
counted AS (
    SELECT allowance_s,
           (SELECT count(*) FROM trades) AS trades,
           (SELECT count(*) FROM trades WHERE lateness > allowance_s) AS late_trades
    FROM unnest([0, 1, 2, 5, 10, 30, 60, 300, 3600]) AS allowances(allowance_s)
)
SELECT *, coalesce(late_trades / nullif(trades, 0), 0) AS late_share
FROM counted
