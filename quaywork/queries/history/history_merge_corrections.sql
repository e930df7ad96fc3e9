WITH candidates AS (
    SELECT txnno, txndate, custno, amount, category, product, city, state, spendby, load_dt
    FROM waiting
    WHERE txnno IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txnno ORDER BY load_dt DESC, line_id DESC) = 1
),
applied AS (
    SELECT * FROM candidates AS c
    WHERE NOT EXISTS (SELECT * FROM txn_history AS h WHERE h.txnno = c.txnno AND h.load_dt > c.load_dt)
)
SELECT *, 'kept' AS change_kind FROM txn_history ANTI JOIN applied USING (txnno)
UNION ALL SELECT *, 'replaced' FROM applied SEMI JOIN txn_history USING (txnno)
UNION ALL SELECT *, 'inserted' FROM applied ANTI JOIN txn_history USING (txnno)
