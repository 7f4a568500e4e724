WITH amounts AS (
    SELECT market, payload, unnest(['Q', 'P', 'TOTAL']) AS field_name
    FROM topic_messages
    WHERE msg_type = '0'
)
SELECT market,
       field_name,
       CASE WHEN value_type IS NULL THEN 'absent'
            WHEN value_type = 'null' THEN 'null'
            WHEN field_number IS NULL THEN 'unusable'
            WHEN coalesce(abs(field_integer::HUGEINT) > 9223372036854775807,
                          abs(field_number) >= pow(2, 63)) THEN 'too_large'
            WHEN value_type = 'string' THEN 'quoted'
            ELSE 'number' END AS written_as,
       count(*) AS trades,
       count(*) FILTER (field_number < 0) AS negatives
FROM amounts LEFT JOIN members USING (payload, field_name)
GROUP BY ALL
