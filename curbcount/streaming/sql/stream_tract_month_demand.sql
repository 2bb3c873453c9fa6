-- uses: tract_month_demand
SELECT * FROM tract_month_demand
