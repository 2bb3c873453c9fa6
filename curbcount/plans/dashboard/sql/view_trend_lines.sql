-- uses: period_trend_lines
SELECT * EXCLUDE (month) FROM period_trend_lines WHERE month = 0
