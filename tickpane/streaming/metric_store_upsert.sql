SELECT metric_key, metric_value, window_end, write_id
FROM (SELECT * FROM store_writes UNION ALL BY NAME SELECT * FROM metric_store)
QUALIFY row_number() OVER (
    PARTITION BY metric_key
    ORDER BY window_end DESC NULLS LAST, written_at DESC NULLS LAST, write_id DESC NULLS LAST
) = 1
