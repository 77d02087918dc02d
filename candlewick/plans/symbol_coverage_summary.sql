-- needs: clean_bars
SELECT symbol, first_datetime, last_datetime, bars, expected_hours, expected_hours - bars AS missing_hours
FROM (SELECT symbol, min(datetime) AS first_datetime, max(datetime) AS last_datetime, count(*) AS bars,
             (epoch_us(max(datetime)) - epoch_us(min(datetime))) // 3600000000 + 1 AS expected_hours
      FROM clean_bars GROUP BY symbol)
