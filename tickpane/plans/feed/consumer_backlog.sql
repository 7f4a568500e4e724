WITH saved AS (
    SELECT group_name, partition_no, committed_at, max(next_offset) AS next_offset
    FROM group_commits
    WHERE next_offset IS NOT NULL
    GROUP BY ALL
)
SELECT saved.*, count(record_id) AS backlog, min(arrived_at) AS oldest_unread_at
FROM saved
LEFT JOIN topic_records AS unread
    ON unread.partition_no = saved.partition_no
    AND offset_no >= next_offset
    AND arrived_at <= committed_at
GROUP BY ALL
