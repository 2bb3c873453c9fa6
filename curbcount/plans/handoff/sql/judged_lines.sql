-- Every data line of the delivered files, with its fields and its fault.
WITH raw AS (
    SELECT
        file_name, line_no,
        regexp_full_match(line_text || ',', '(( *"([^"]|"")*" *|[^",]*),)*') AS well_quoted,
        [trim(f, ' ') FOR f IN regexp_extract_all(line_text || ',', '(("[^"]*"|[^",])*),', 1)]
            AS raw_fields
    FROM handoff_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), split AS (
    SELECT
        *,
        [CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END
            FOR f IN [if(r LIKE '"%', replace(r[2:-2], '""', '"'), r) FOR r IN raw_fields]] AS fields
    FROM raw
), checked AS (
    SELECT
        *,
        list_position(list_transform(fields, lambda f, i: CASE
            WHEN f IS NULL THEN true
            WHEN i = 1 THEN length(f) <= 11
            WHEN i = 2 THEN regexp_full_match(f, '[+-]?0*[0-9]{1,2}')
            WHEN i IN (3, 11, 12, 13) THEN regexp_full_match(f, '[+-]?0*[0-9]{1,38}')
            WHEN regexp_full_match(f, 'NaN|[+-]?Infinity') THEN true
            ELSE regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(f AS DOUBLE)) IS TRUE
        END), false) AS bad_position
    FROM split
)
SELECT
    file_name, line_no, fields,
    CASE
        WHEN NOT well_quoted THEN 'quotes'
        WHEN len(fields) <> 23 THEN 'field_count'
        WHEN bad_position > 0 THEN 'value'
    END AS fault,
    CASE WHEN fault = 'value' THEN [
        'tract_id', 'month', 'trip_count', 'trips_per_capita', 'trips_per_household',
        'total_revenue', 'avg_trip_miles', 'avg_trip_minutes', 'avg_trip_total', 'avg_tip_rate',
        'total_pop', 'households', 'commuters_16_over', 'car_share', 'transit_share', 'walk_share',
        'work_home_share', 'no_car_share', 'children_share', 'in_school_share', 'median_income',
        'income_per_capita', 'bachelors_rate'
    ][bad_position] END AS bad_column
FROM checked
