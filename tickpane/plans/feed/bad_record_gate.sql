WITH stopped AS (
    SELECT partition_no, offset_no, reason,
           min(offset_no) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no) AS stop
    FROM topic_messages
)
SELECT partition_no,
       count(reason) AS bad_records,
       min(stop) AS first_bad_offset,
       count(*) FILTER (stop IS NULL OR offset_no < stop) AS readable_records,
       count(*) FILTER (offset_no >= stop) AS blocked_records,
       count(reason) = 0 AS passed
FROM stopped
GROUP BY partition_no
