-- uses: judged_trips, clean_census, tract_month_demand
WITH fates AS (
    SELECT
        month, trip_total,
        CASE
            WHEN NOT accepted THEN 'rejected'
            WHEN tract_id NOT LIKE '17031%' THEN 'outside'
            WHEN tract_id IN (SELECT tract_id FROM clean_census) THEN 'matched'
            ELSE 'unmatched'
        END AS fate
    FROM judged_trips
    WHERE ok_year
), published AS (
    SELECT month, sum(trip_count)::BIGINT AS trips, sum(total_revenue) AS revenue
    FROM tract_month_demand
    GROUP BY month
)
SELECT
    month,
    count(fate) AS raw_trips,
    count(*) FILTER (fate = 'rejected') AS rejected_trips,
    count(*) FILTER (fate = 'outside') AS outside_trips,
    count(*) FILTER (fate = 'unmatched') AS unmatched_trips,
    count(*) FILTER (fate = 'matched') AS matched_trips,
    coalesce(trips, 0) AS table_trips,
    coalesce(sum(trip_total) FILTER (fate = 'matched'), 0) AS matched_revenue,
    coalesce(revenue, 0) AS table_revenue
FROM (SELECT unnest(range(1, 13))::INTEGER AS month)
LEFT JOIN fates USING (month)
LEFT JOIN published USING (month)
GROUP BY month, trips, revenue
