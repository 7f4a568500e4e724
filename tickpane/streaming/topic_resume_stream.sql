WITH positions AS (
    SELECT partition_no, next_offset
    FROM group_commits
    WHERE group_name = 'test'
    QUALIFY row_number() OVER (
        PARTITION BY partition_no ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)
SELECT record_id, partition_no, offset_no, payload
FROM topic_records JOIN positions USING (partition_no)
WHERE offset_no >= next_offset
