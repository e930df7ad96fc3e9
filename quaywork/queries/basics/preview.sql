SELECT row_number() OVER (
    ORDER BY load_dt DESC, txnno, txndate, custno, amount, category, product, city, state, spendby
)::INT AS row_no, *
FROM txn_history
QUALIFY row_no <= 10
