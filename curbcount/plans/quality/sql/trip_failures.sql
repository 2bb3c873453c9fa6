-- Every raw trip with the names of the rules that it fails, in order.
-- uses: judged_trips
SELECT
    *,
    ['tracts', 'year', 'positive', 'money', 'limits', 'speed', 'tract_code'] AS all_rules,
    list_where(all_rules, [NOT ok_tracts, NOT ok_year, NOT ok_positive, NOT ok_money,
        NOT ok_limits, NOT ok_speed, NOT ok_tract_code]) AS failed_rules
FROM judged_trips
