-- Every raw census row with its shares and the reason, if any, for which it is dropped.
WITH shares AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(right(geo_id, 11), '[0-9]{11}') THEN right(geo_id, 11) END
            AS tract_id,
        commuters_by_car_truck_van / nullif(commuters_16_over, 0) AS car_share,
        commuters_by_public_transportation / nullif(commuters_16_over, 0) AS transit_share,
        walked_to_work / nullif(commuters_16_over, 0) AS walk_share,
        worked_at_home / nullif(workers_16_and_over, 0) AS work_home_share,
        no_cars / nullif(households, 0) AS no_car_share,
        children / nullif(total_pop, 0) AS children_share,
        in_school / nullif(total_pop, 0) AS in_school_share,
        bachelors_degree_2 / nullif(total_pop, 0) AS bachelors_rate
    FROM census_tracts
), faults AS (
    SELECT
        *,
        list_where(
            ['commuters_16_over', 'households', 'total_pop', 'workers_16_and_over'],
            [(v > 0 AND NOT isnan(v)) IS NOT TRUE
                FOR v IN [commuters_16_over, households, total_pop, workers_16_and_over]]
        ) AS bad_denominators,
        list_where(
            ['bachelors_rate', 'car_share', 'children_share', 'in_school_share', 'no_car_share',
                'transit_share', 'walk_share', 'work_home_share'],
            [(v BETWEEN 0 AND 1) IS NOT TRUE
                FOR v IN [bachelors_rate, car_share, children_share, in_school_share, no_car_share,
                    transit_share, walk_share, work_home_share]]
        ) AS bad_shares
    FROM shares
)
SELECT
    *,
    CASE
        WHEN tract_id IS NULL THEN 'bad_geo_id'
        WHEN tract_id NOT LIKE '17031%' THEN 'other_county'
        WHEN len(bad_denominators) > 0 THEN 'denominator'
        WHEN len(bad_shares) > 0 THEN 'share'
    END AS reason
FROM faults
