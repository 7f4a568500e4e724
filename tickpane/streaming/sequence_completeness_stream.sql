WITH numbered AS (
    SELECT market, fsym, tsym, ccseq,
           lead(ccseq) OVER (PARTITION BY market, fsym, tsym ORDER BY ccseq) - ccseq AS jump
    FROM topic_messages
    WHERE msg_type = '0' AND market || fsym || tsym IS NOT NULL AND ccseq >= 0
)
SELECT market, fsym, tsym,
       min(ccseq) AS first_seq,
       max(ccseq) AS last_seq,
       min(ccseq) FILTER (jump IS NULL OR jump > 1) AS complete_through,
       sum(greatest(jump - 1, 0))::BIGINT AS missing,
       count(*) FILTER (jump > 1) AS open_gaps,
       count(*) FILTER (jump = 0) AS repeats
FROM numbered
GROUP BY ALL
