SELECT grain_s,
       make_timestamp(ts // grain_s * grain_s * 1000000) AS period_start,
       count(*) AS messages,
       count(*) FILTER (is_buy) AS buys,
       coalesce(sum(volume) FILTER (is_buy), 0)::DECIMAL(38, 0) AS volume_sum,
       coalesce(sum(volume) FILTER (is_buy) // buys, 0)::BIGINT AS avg_volume,
       greatest(max(price) FILTER (is_buy AND isfinite(price)), 0) AS max_price
FROM archive, unnest([5, 60, 300, 3600, 86400]) AS grains(grain_s)
WHERE has_ts
GROUP BY grain_s, period_start
