SELECT * FROM txn_history
WHERE load_dt::DATE > (SELECT max(load_dt)::DATE - 7 FROM txn_history)
