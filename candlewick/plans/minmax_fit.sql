-- needs: finite_clean_bars
SELECT symbol, min(open) AS open_min, max(open) AS open_max, min(high) AS high_min, max(high) AS high_max,
       min(low) AS low_min, max(low) AS low_max, min(close) AS close_min, max(close) AS close_max,
       min(volume) AS volume_min, max(volume) AS volume_max
FROM finite_clean_bars GROUP BY symbol
