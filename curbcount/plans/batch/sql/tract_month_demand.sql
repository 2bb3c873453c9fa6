-- uses: backfill_demand_by_month
SELECT * EXCLUDE (year) FROM backfill_demand_by_month WHERE year = 2017
