WITH neighbours AS (
    SELECT txnno, lead(txnno) OVER (ORDER BY txnno) AS next_no
    FROM (SELECT DISTINCT txnno FROM txn_history WHERE txnno IS NOT NULL)
    QUALIFY next_no::HUGEINT - txnno > 1
)
SELECT n.txnno + 1 AS gap_start, next_no - 1 AS gap_end,
    try_cast(next_no::HUGEINT - n.txnno - 1 AS BIGINT) AS missing_count,
    count(DISTINCT w.txnno) AS waiting_count
FROM neighbours AS n LEFT JOIN waiting AS w ON w.txnno > n.txnno AND w.txnno < next_no
GROUP BY n.txnno, next_no
