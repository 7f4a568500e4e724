WITH checked AS (
    SELECT *,
           CASE WHEN isfinite(qty) AND isfinite(price) AND isfinite(total)
                THEN abs(total - qty * price) END AS gap
    FROM trade_history
    WHERE msg_type = '0'
)
SELECT market, fsym, tsym,
       count(*) AS trades,
       count(*) FILTER (gap IS NULL) AS unchecked,
       count(*) FILTER (gap > 1e-6 * abs(total)) AS violations,
       max(gap) FILTER (gap > 1e-6 * abs(total)) AS worst_gap
FROM checked
GROUP BY ALL
