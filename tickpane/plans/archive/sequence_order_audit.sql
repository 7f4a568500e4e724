WITH numbered AS (
    SELECT market, fsym, tsym, ccseq,
           count(*) AS copies,
           count(DISTINCT (trade_id, qty, price)) AS versions,
           min(ts) FILTER (has_ts) AS traded
    FROM instrument_trades
    WHERE ccseq >= 0
    GROUP BY ALL
),
stepped AS (
    SELECT *,
           lag(traded IGNORE NULLS) OVER (PARTITION BY market, fsym, tsym ORDER BY ccseq) - traded
               AS step_back
    FROM numbered
)
SELECT market, fsym, tsym,
       sum(copies)::BIGINT AS trades,
       count(*) AS numbers,
       count(*) FILTER (copies > 1) AS repeated_numbers,
       count(*) FILTER (versions > 1) AS conflicting_numbers,
       count(*) FILTER (step_back > 0) AS backward_steps,
       greatest(max(step_back), 0) AS worst_step_s
FROM stepped
GROUP BY ALL
