-- Relations that the jobs' SQL statements share.
WITH texts AS (
    SELECT payload FROM topic_records WHERE payload IS NOT NULL
    UNION
    SELECT payload FROM feed_frames
),
-- DuckDB's parser also accepts NaN, Infinity and trailing commas, which JSON does not.
checked_texts AS (
    SELECT payload,
           json_valid(payload) AND NOT regexp_matches(
               regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) AS is_json,
           is_json AND regexp_matches(payload, '^\s*\{') AS is_object
    FROM texts
),
members AS (
    SELECT payload,
           member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS value_type,
           CASE WHEN value_type IN ('number', 'string', 'boolean')
                THEN json_extract_string(member.value, '$') END AS field_text,
           CASE WHEN regexp_full_match(field_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(field_text AS DOUBLE) END AS field_number,
           CASE WHEN regexp_full_match(field_text, '-?(0|[1-9]\d*)')
                THEN TRY_CAST(field_text AS BIGINT) END AS field_integer
    FROM checked_texts, json_each(CASE WHEN is_object THEN payload ELSE '{}' END) AS member
    QUALIFY row_number() OVER (PARTITION BY payload, member.key ORDER BY member.id DESC) = 1
),
decoded_texts AS (
    SELECT payload, is_json, is_object,
           list(field_name) AS field_names,
           max(field_text) FILTER (field_name = 'TYPE') AS msg_type,
           max(field_text) FILTER (field_name = 'M') AS market,
           max(field_text) FILTER (field_name = 'FSYM') AS fsym,
           max(field_text) FILTER (field_name = 'TSYM') AS tsym,
           max(field_text) FILTER (field_name = 'F') AS flags,
           max(field_text) FILTER (field_name = 'ID') AS trade_id,
           max(field_integer) FILTER (field_name = 'TS') AS ts,
           max(field_number) FILTER (field_name = 'Q' AND isfinite(field_number)) AS qty,
           max(field_number) FILTER (field_name = 'P' AND isfinite(field_number)) AS price,
           max(field_number) FILTER (field_name = 'TOTAL' AND isfinite(field_number)) AS total,
           max(field_integer) FILTER (field_name = 'TOTAL') AS integer_total,
           max(field_integer) FILTER (field_name = 'RTS') AS rts,
           max(field_integer) FILTER (field_name = 'CCSEQ') AS ccseq,
           coalesce(max(field_integer) FILTER (
               field_name = 'TSNS' AND field_integer BETWEEN 0 AND 999999999), 0) AS tsns,
           coalesce(max(field_integer) FILTER (
               field_name = 'RTSNS' AND field_integer BETWEEN 0 AND 999999999), 0) AS rtsns
    FROM checked_texts LEFT JOIN members USING (payload)
    GROUP BY payload, is_json, is_object
),
judged_texts AS (
    SELECT *,
           coalesce(msg_type = '0' AND (fsym = 'BTC' AND tsym = 'USD' AND flags = '2'
               OR fsym = 'USD' AND tsym = 'BTC' AND flags = '10'), false) AS is_buy,
           coalesce(integer_total, TRY_CAST(trunc(total) AS BIGINT), 0) AS volume,
           CASE WHEN NOT is_json THEN 'not_json'
                WHEN NOT is_object THEN 'not_object'
                WHEN NOT list_contains(field_names, 'TYPE') THEN 'no_type'
                WHEN msg_type IS DISTINCT FROM '0' THEN NULL
                WHEN NOT list_has_all(field_names, ['FSYM', 'TSYM']) THEN 'no_symbol'
                WHEN (fsym = 'BTC' AND tsym = 'USD' OR fsym = 'USD' AND tsym = 'BTC')
                    AND NOT list_contains(field_names, 'F') THEN 'no_flag' END AS defect
    FROM decoded_texts
),
topic_messages AS (
    SELECT *, CASE WHEN payload IS NULL THEN 'not_json' ELSE defect END AS reason
    FROM topic_records LEFT JOIN judged_texts USING (payload)
),
frame_messages AS (
    SELECT *, msg_type || '~' || market || '~' || fsym || '~' || tsym AS channel
    FROM feed_frames JOIN judged_texts USING (payload)
),
requested_channels AS (
    SELECT session_id, sent_at, unnest(subs) AS channel FROM feed_requests WHERE verb = 'SubAdd'
),
archive AS (
    SELECT *,
           coalesce(msg_type = '0' AND (fsym = 'BTC' AND tsym = 'USD' AND flags = '2'
               OR fsym = 'USD' AND tsym = 'BTC' AND flags = '10'), false) AS is_buy,
           coalesce(TRY_CAST(trunc(total) AS BIGINT), 0) AS volume,
           ts BETWEEN 1 AND 4000000000 AS has_ts,
           rts BETWEEN 1 AND 4000000000 AS has_rts,
           -- Parquet statistics leave NaN out, so DuckDB may skip a range check that NaN fails.
           isfinite(qty) AND qty BETWEEN 1e-15 AND 1e15 AS has_qty,
           isfinite(price) AND price BETWEEN 1e-15 AND 1e15 AS has_price
    FROM trade_history
),
instrument_trades AS (
    SELECT * FROM archive
    WHERE msg_type = '0' AND market IS NOT NULL AND fsym IS NOT NULL AND tsym IS NOT NULL
),
priced_trades AS (
    SELECT *, row_number() OVER (ORDER BY ts, coalesce(tsns, 0), row_id) AS trade_order
    FROM instrument_trades
    WHERE has_ts AND has_price AND has_qty
),
-- A message in the five seconds from t counts in the windows that end at t + reach.
metric_reaches AS (
    SELECT 'BTC-USD-SELL' AS metric_key, unnest(range(5, 301, 5)) AS reach
    UNION ALL
    SELECT 'BTC-USD-SELL-P', unnest(range(5, 11, 5))
)
