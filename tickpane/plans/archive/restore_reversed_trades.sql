WITH recorded AS (
    SELECT *, coalesce(flags IN ('9', '10', '12'), false) AS was_reversed FROM priced_trades
),
restored AS (
    SELECT row_id, market,
           if(was_reversed, recorded.tsym, recorded.fsym) AS fsym,
           if(was_reversed, recorded.fsym, recorded.tsym) AS tsym,
           CASE WHEN flags IN ('1', '9') THEN 'SELL' WHEN flags IN ('2', '10') THEN 'BUY'
                ELSE 'UNKNOWN' END AS side,
           was_reversed,
           if(was_reversed, 1 / recorded.price, recorded.price) AS price,
           if(was_reversed, recorded.qty * recorded.price, recorded.qty) AS qty
    FROM recorded
)
SELECT *, qty * price AS total
FROM restored
