-- uses: judged_census
SELECT
    geo_id, tract_id, reason,
    CASE reason WHEN 'denominator' THEN bad_denominators WHEN 'share' THEN bad_shares ELSE [] END
        AS failed_columns
FROM judged_census
WHERE reason IS NOT NULL
