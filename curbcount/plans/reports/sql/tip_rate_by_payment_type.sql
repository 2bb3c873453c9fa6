-- uses: judged_trips
WITH trips AS (
    SELECT
        *,
        coalesce(nullif(translate(
            trim(payment_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''), 'unknown') AS payment,
        fare > 0 AND isfinite(tips) AS rated
    FROM judged_trips
    WHERE accepted
)
SELECT
    tract_id, payment,
    count(*) AS trip_count,
    count(*) FILTER (rated) AS rated_trips,
    count(*) FILTER (rated AND tips > 0) AS tipped_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY tract_id) AS tract_share,
    avg(tip_rate) FILTER (rated) AS avg_tip_rate,
    sum(tips) FILTER (rated) / sum(fare) FILTER (rated) AS pooled_tip_rate
FROM trips
GROUP BY tract_id, payment
