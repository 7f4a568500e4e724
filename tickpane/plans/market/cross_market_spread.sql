WITH quotes AS (
    SELECT market, fsym, tsym,
           make_timestamp((ts // 60 * 60 + reach) * 1000000) AS quoted_at,
           arg_max(price, trade_order) AS quote
    FROM priced_trades, unnest(range(60, 301, 60)) AS reaches(reach)
    GROUP BY ALL
)
SELECT fsym, tsym, quoted_at,
       count(*) AS markets,
       first(market ORDER BY quote, market) AS low_market,
       min(quote) AS low_price,
       first(market ORDER BY quote DESC, market) AS high_market,
       max(quote) AS high_price,
       max(quote) / min(quote) AS price_ratio
FROM quotes
GROUP BY ALL
HAVING count(*) >= 2
