WITH lags AS (
    SELECT market, rts,
           (rts - ts) * 1000000
               + CASE WHEN rtsns BETWEEN 0 AND 999999999 THEN rtsns // 1000 ELSE 0 END
               - CASE WHEN tsns BETWEEN 0 AND 999999999 THEN tsns // 1000 ELSE 0 END AS lag_us
    FROM archive
    WHERE msg_type = '0' AND market IS NOT NULL AND has_ts AND has_rts
)
SELECT market,
       date_trunc('hour', make_timestamp(rts * 1000000)) AS hour_start,
       count(*) AS trades,
       min(lag_us) AS min_lag_us,
       max(lag_us) AS max_lag_us,
       avg(lag_us) AS mean_lag_us,
       count(*) FILTER (lag_us < 0) AS early_trades,
       count(*) FILTER (lag_us > 10000000) AS late_trades
FROM lags
GROUP BY ALL
