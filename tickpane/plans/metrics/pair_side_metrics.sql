WITH sided AS (
    SELECT if(flags IN ('9', '10', '12'), archive.tsym, archive.fsym) AS fsym,
           if(flags IN ('9', '10', '12'), archive.fsym, archive.tsym) AS tsym,
           CASE WHEN flags IN ('1', '9') THEN 'SELL' WHEN flags IN ('2', '10') THEN 'BUY'
                WHEN flags IN ('4', '12') THEN 'UNKNOWN' END AS side,
           ts, volume, price
    FROM archive
    WHERE msg_type = '0' AND archive.fsym || archive.tsym IS NOT NULL AND has_ts
)
SELECT fsym, tsym, side,
       make_timestamp((ts // 60 * 60 + reach) * 1000000) AS window_end,
       count(*) AS trades,
       (sum(volume) // count(*))::BIGINT AS avg_volume,
       greatest(max(price) FILTER (isfinite(price)), 0) AS max_price
FROM sided, unnest(range(60, 301, 60)) AS reaches(reach)
WHERE side IS NOT NULL
GROUP BY ALL
