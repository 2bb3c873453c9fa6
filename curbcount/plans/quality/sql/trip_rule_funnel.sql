-- uses: trip_failures
WITH steps AS (
    SELECT
        unnest(range(1, 8))::INTEGER AS step,
        unnest(['tracts', 'year', 'positive', 'money', 'limits', 'speed', 'tract_code']) AS rule_name
), tests AS (
    SELECT
        unnest(all_rules) AS rule_name, failed_rules,
        coalesce(list_position(all_rules, failed_rules[1]), 8) AS dropped_at
    FROM trip_failures
)
SELECT
    step, rule_name,
    count(*) FILTER (dropped_at >= step) AS rows_in,
    count(*) FILTER (dropped_at = step) AS rows_dropped,
    count(*) FILTER (dropped_at > step) AS rows_out,
    count(*) FILTER (list_contains(failed_rules, rule_name)) AS rows_failing,
    count(*) FILTER (failed_rules = [rule_name]) AS rows_failing_alone
FROM steps LEFT JOIN tests USING (rule_name)
GROUP BY step, rule_name
