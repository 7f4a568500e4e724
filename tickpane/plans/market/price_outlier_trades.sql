SELECT row_id, market, fsym, tsym, price,
       median(price) OVER same_period AS median_price,
       price / median_price AS price_ratio,
       count(*) OVER same_period AS peers
FROM priced_trades
WINDOW same_period AS (PARTITION BY fsym, tsym, ts // 300)
QUALIFY peers >= 3 AND (price_ratio < 0.95 OR price_ratio > 1.05)
