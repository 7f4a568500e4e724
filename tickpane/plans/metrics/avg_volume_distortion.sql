WITH buys AS (
    SELECT *, TRY_CAST(trunc(total) AS BIGINT) IS NULL AS is_zeroed
    FROM archive
    WHERE is_buy AND has_ts
)
SELECT date_trunc('hour', make_timestamp(ts * 1000000)) AS hour_start,
       count(*) AS buys,
       count(*) FILTER (flags = '10') AS reversed_buys,
       count(*) FILTER (is_zeroed) AS zeroed_buys,
       (sum(volume) // count(*))::BIGINT AS published_avg,
       avg(if(is_zeroed, 0, total)) AS plain_avg,
       avg(if(flags = '10', qty, qty * price))
           FILTER (has_price AND has_qty) AS usd_avg
FROM buys
GROUP BY ALL
