-- uses: load_demand_csv
SELECT * EXCLUDE (file_name, line_no), file_name, line_no
FROM (
    SELECT *
    FROM load_demand_csv
    QUALIFY row_number() OVER (PARTITION BY tract_id, month ORDER BY file_name DESC, line_no DESC)
        = if(tract_id IS NULL OR month IS NULL, NULL, 1)
)
