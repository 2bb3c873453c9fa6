-- uses: period_trend_lines
SELECT * FROM period_trend_lines WHERE month > 0
