WITH RECURSIVE links AS (
    SELECT asset, next_asset, count(*) AS trades, arg_max(rate, trade_order) AS rate
    FROM (
        SELECT unnest([fsym, tsym]) AS asset, unnest([tsym, fsym]) AS next_asset,
               unnest([price, 1 / price]) AS rate, trade_order
        FROM priced_trades
        WHERE fsym <> tsym
    )
    GROUP BY asset, next_asset
),
routes(asset, hops, next_asset, usd_price) USING KEY (asset) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT links.asset, hops + 1, links.next_asset, rate * usd_price
    FROM routes JOIN links ON links.next_asset = routes.asset
    WHERE links.asset NOT IN (SELECT asset FROM recurring.routes)
    QUALIFY row_number() OVER (PARTITION BY links.asset ORDER BY trades DESC, links.next_asset) = 1
)
SELECT *
FROM (SELECT DISTINCT asset FROM links) LEFT JOIN routes USING (asset)
