-- Every demand row in every state, with the state's bounds and the sheets whose selection it fails.
-- uses: view_rows
WITH states AS (
    SELECT
        state_id,
        coalesce(month_min, 1) AS month_min,
        coalesce(month_max, 12) AS month_max,
        coalesce(nullif(income_min, 'NaN'), 10980) AS income_min,
        coalesce(nullif(income_max, 'NaN'), 160833) AS income_max,
        coalesce(nullif(no_car_min, 'NaN'), 0.01320361362056984e0) AS no_car_min,
        coalesce(nullif(no_car_max, 'NaN'), 0.74773413897280971e0) AS no_car_max
    FROM dashboard_states
), failures AS (
    SELECT state_id, tract_id, car_bin, no_car_bin, sheet
    FROM (SELECT DISTINCT tract_id, geoid10, car_bin, no_car_bin FROM view_rows)
    JOIN view_selections ON sheet IN ('income', 'walk', 'map', 'car_share', 'no_car_box')
    GROUP BY ALL
    HAVING NOT bool_or(CASE sheet
        WHEN 'map' THEN tract = geoid10
        WHEN 'car_share' THEN bin_index = car_bin
        WHEN 'no_car_box' THEN bin_index = no_car_bin AND tract IS NOT DISTINCT FROM geoid10
        ELSE tract = tract_id
    END IS TRUE)
), failed AS (
    SELECT state_id, tract_id, car_bin, no_car_bin, list(sheet) AS sheets FROM failures GROUP BY ALL
)
SELECT * EXCLUDE (sheets), coalesce(sheets, []) AS failed_sheets
FROM (SELECT *, unnest((SELECT list(state_id) FROM states)) AS state_id FROM view_rows)
JOIN states USING (state_id)
LEFT JOIN failed USING (state_id, tract_id, car_bin, no_car_bin)
