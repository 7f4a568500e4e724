WITH buys AS (
    SELECT ts, volume, rts IS NULL OR rts <= ts + 10 AS on_time
    FROM archive
    WHERE is_buy AND has_ts
)
SELECT make_timestamp((ts // 5 * 5 + reach) * 1000000) AS window_end,
       count(*) FILTER (on_time) AS first_buys,
       coalesce(sum(volume) FILTER (on_time) // first_buys, 0)::BIGINT AS first_avg,
       count(*) AS final_buys,
       (sum(volume) // count(*))::BIGINT AS final_avg
FROM buys, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY window_end
HAVING NOT bool_and(on_time)
