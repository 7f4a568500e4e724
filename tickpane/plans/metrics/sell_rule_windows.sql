WITH timed AS (
    SELECT *,
           msg_type = '0' AND (fsym = 'BTC' AND tsym = 'USD' AND flags <> '9'
               OR fsym = 'USD' AND tsym = 'BTC' AND flags = '9') AS qualifies
    FROM archive
    WHERE has_ts
)
SELECT make_timestamp((ts // 5 * 5 + reach) * 1000000) AS window_end,
       count(*) FILTER (qualifies) AS trades,
       coalesce(sum(volume) FILTER (qualifies) // trades, 0)::BIGINT AS avg_volume,
       greatest(max(price) FILTER (qualifies AND isfinite(price)), 0) AS max_price
FROM timed, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY window_end
