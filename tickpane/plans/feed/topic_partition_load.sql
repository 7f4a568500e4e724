WITH records AS (
    SELECT *,
           count(*) OVER (PARTITION BY partition_no, time_bucket(INTERVAL 5 SECOND, arrived_at))
               AS burst
    FROM topic_records
)
SELECT partition_no,
       count(*) AS record_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS byte_count,
       min(offset_no) AS first_offset,
       max(offset_no) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT offset_no) AS missing_offsets,
       max(burst) AS peak_records,
       record_count / avg(record_count) OVER () AS load_ratio
FROM records
GROUP BY partition_no
