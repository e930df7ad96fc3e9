SELECT id, custfname, custlname, custage, custprofession,
    row_number() OVER by_day::INT AS version_no,
    drop_date AS valid_from,
    lead(drop_date) OVER by_day AS valid_to
FROM (
    SELECT * FROM drop_customers
    QUALIFY (id, custfname, custlname, custage, custprofession) IS DISTINCT FROM
        lag((id, custfname, custlname, custage, custprofession)) OVER (PARTITION BY id ORDER BY drop_date)
)
WINDOW by_day AS (PARTITION BY id ORDER BY drop_date)
