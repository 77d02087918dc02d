-- needs: clean_bars
SELECT CAST(datetime AS DATE) AS date, count(DISTINCT symbol) AS approx_symbols
FROM clean_bars GROUP BY 1
