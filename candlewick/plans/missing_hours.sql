-- needs: clean_bars
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 - 1 AS missing_hours
FROM (SELECT symbol, datetime AS gap_start, lead(datetime) OVER (PARTITION BY symbol ORDER BY datetime) AS gap_end
      FROM clean_bars)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
