-- uses: trip_failures
SELECT
    trip_start_timestamp::DATE AS trip_date,
    coalesce(failed_rules[1], 'accepted') AS outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY trip_date) AS day_share
FROM trip_failures
GROUP BY trip_date, outcome
