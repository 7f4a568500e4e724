WITH specs AS (
    SELECT spec_id, metric_key, fsym, tsym, direct_flag, reversed_flag, stat_name,
           coalesce(amount_field, if(stat_name = 'avg', 'TOTAL', 'P')) AS field,
           coalesce(window_s, if(stat_name = 'avg', 300, 10)) AS size,
           coalesce(slide_s, 5) AS slide
    FROM metric_specs
    WHERE stat_name IN ('avg', 'max') AND field IN ('TOTAL', 'P', 'Q') AND size > 0 AND slide > 0
),
placed AS (
    SELECT spec_id, metric_key, stat_name,
           unnest(range(rts // slide * slide + size, rts, -slide)) AS end_second,
           msg_type = '0' AND (
               archive.fsym = specs.fsym AND archive.tsym = specs.tsym AND flags = direct_flag
               OR archive.fsym = specs.tsym AND archive.tsym = specs.fsym AND flags = reversed_flag
           ) AS is_match,
           CASE field WHEN 'TOTAL' THEN total WHEN 'P' THEN price ELSE qty END AS amount,
           TRY_CAST(trunc(amount) AS BIGINT) AS whole
    FROM specs JOIN archive ON has_rts
)
SELECT spec_id, metric_key,
       make_timestamp(end_second * 1000000) AS window_end,
       CASE stat_name
           WHEN 'avg' THEN coalesce(sum(whole) FILTER (is_match) // count_if(is_match), 0)::DOUBLE
           ELSE greatest(max(amount) FILTER (is_match AND whole IS NOT NULL), 0)
       END AS metric_value
FROM placed
GROUP BY spec_id, metric_key, stat_name, end_second
