SELECT *
FROM trip_corrections
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY published_at DESC NULLS LAST, correction_id DESC
) = 1
