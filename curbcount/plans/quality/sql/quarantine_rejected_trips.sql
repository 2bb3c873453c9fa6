-- uses: trip_failures
SELECT
    trip_id, trip_start_timestamp, pickup_census_tract, failed_rules[1] AS first_rule, failed_rules
FROM trip_failures
WHERE NOT accepted
