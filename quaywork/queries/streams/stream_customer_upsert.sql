SELECT id, custfname, custlname, custage, custprofession, drop_date,
    min(drop_date) OVER (PARTITION BY id) AS first_drop_date,
    count(*) OVER (PARTITION BY id) AS sightings
FROM well_formed
WHERE drop_date IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC, line_id DESC) = 1
