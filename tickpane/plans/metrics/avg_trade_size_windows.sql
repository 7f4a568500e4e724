WITH timed AS (
    SELECT rts, flags, CASE WHEN is_buy AND has_qty THEN qty END AS size
    FROM archive
    WHERE has_rts
)
SELECT make_timestamp((rts // 5 * 5 + reach) * 1000000) AS window_end,
       count(size) AS sized_buys,
       coalesce(avg(size), 0) AS avg_size,
       coalesce(avg(size) FILTER (flags = '2'), 0) AS direct_avg_size
FROM timed, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY window_end
