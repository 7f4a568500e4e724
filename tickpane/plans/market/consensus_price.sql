WITH RECURSIVE quotes AS (
    SELECT fsym, tsym, date_trunc('hour', make_timestamp(ts * 1000000)) AS hour_start, market,
           sum(qty * price) / sum(qty) AS quote
    FROM priced_trades
    GROUP BY ALL
),
remaining AS (
    SELECT *, 0::BIGINT AS markets_dropped, NULL::VARCHAR AS first_dropped FROM quotes
    UNION ALL
    SELECT fsym, tsym, hour_start, market, quote, markets_dropped + 1,
           coalesce(first_dropped, first(market) OVER by_distance)
    FROM (
        SELECT *, avg(quote) OVER pair_hour AS consensus, count(*) OVER pair_hour AS markets
        FROM remaining
        WINDOW pair_hour AS (PARTITION BY fsym, tsym, hour_start)
    )
    WHERE markets > 2
    WINDOW by_distance AS (
        PARTITION BY fsym, tsym, hour_start ORDER BY abs(quote - consensus) DESC, market
    )
    QUALIFY row_number() OVER by_distance > 1
        AND first(abs(quote - consensus)) OVER by_distance > 0.01 * consensus
)
SELECT fsym, tsym, hour_start, avg(quote) AS consensus_price, count(*) AS markets_kept,
       markets_dropped, first_dropped
FROM remaining
GROUP BY fsym, tsym, hour_start, markets_dropped, first_dropped
QUALIFY markets_dropped = max(markets_dropped) OVER (PARTITION BY fsym, tsym, hour_start)
