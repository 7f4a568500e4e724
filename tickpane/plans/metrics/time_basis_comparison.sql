WITH buys AS (
    SELECT unnest([ts, rts]) AS moment, unnest([true, false]) AS by_event, volume
    FROM archive
    WHERE is_buy AND has_ts AND has_rts
)
SELECT make_timestamp((moment // 5 * 5 + reach) * 1000000) AS window_end,
       count(*) FILTER (by_event) AS event_buys,
       coalesce(sum(volume) FILTER (by_event) // event_buys, 0)::BIGINT AS event_avg,
       count(*) FILTER (NOT by_event) AS arrival_buys,
       coalesce(sum(volume) FILTER (NOT by_event) // arrival_buys, 0)::BIGINT AS arrival_avg
FROM buys, unnest(range(5, 301, 5)) AS reaches(reach)
GROUP BY window_end
HAVING event_buys <> arrival_buys OR event_avg <> arrival_avg
