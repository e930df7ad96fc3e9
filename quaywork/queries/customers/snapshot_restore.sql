SELECT folder, id, custfname, custlname, custage, custprofession
FROM snapshot_lines
WHERE sound AND folder = (
    SELECT folder FROM cust_snapshot_lines GROUP BY folder HAVING bool_and(finished) ORDER BY folder DESC LIMIT 1
)
