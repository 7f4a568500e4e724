WITH prices AS (
    SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) + to_seconds(reach) AS window_end,
           coalesce(max(price) FILTER (is_buy AND price > 0), 0) AS max_price
    FROM topic_messages, unnest([5, 10]) AS reaches(reach)
    WHERE reason IS NULL
    GROUP BY window_end
),
spelled AS (
    SELECT *, [printf('%.' || digits || 'E', max_price) FOR digits IN range(1, 17)] AS spellings
    FROM prices
)
SELECT window_end,
       max_price,
       CASE WHEN max_price = 0 OR max_price >= 0.001 AND max_price < 1e7 THEN max_price::VARCHAR
            ELSE regexp_replace(
                [spelling FOR spelling IN spellings IF spelling::DOUBLE = max_price][1],
                'E\+?(-?)0*', 'E\1')
       END AS value_text
FROM spelled
