WITH periods AS (
    SELECT market, fsym, tsym,
           (count(*) FILTER (flags IN ('2', '10')) - count(*) FILTER (flags IN ('1', '9')))
               / count(*) AS x,
           ln(arg_max(price, trade_order) / arg_min(price, trade_order)) AS y
    FROM priced_trades
    GROUP BY market, fsym, tsym, ts // 300
    HAVING count(*) >= 2
)
SELECT market, fsym, tsym,
       count(*) AS points,
       regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM periods
GROUP BY ALL
HAVING count(*) >= 10 AND min(x) < max(x)
