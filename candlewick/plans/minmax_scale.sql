-- needs: finite_clean_bars
SELECT symbol, datetime,
  CASE WHEN max(open) OVER s = min(open) OVER s THEN 0.5 ELSE (open - min(open) OVER s) / (max(open) OVER s - min(open) OVER s) END AS open_scaled,
  CASE WHEN max(high) OVER s = min(high) OVER s THEN 0.5 ELSE (high - min(high) OVER s) / (max(high) OVER s - min(high) OVER s) END AS high_scaled,
  CASE WHEN max(low) OVER s = min(low) OVER s THEN 0.5 ELSE (low - min(low) OVER s) / (max(low) OVER s - min(low) OVER s) END AS low_scaled,
  CASE WHEN max(close) OVER s = min(close) OVER s THEN 0.5 ELSE (close - min(close) OVER s) / (max(close) OVER s - min(close) OVER s) END AS close_scaled,
  CASE WHEN max(volume) OVER s = min(volume) OVER s THEN 0.5 ELSE (volume - min(volume) OVER s) / (max(volume) OVER s - min(volume) OVER s) END AS volume_scaled
FROM finite_clean_bars WINDOW s AS (PARTITION BY symbol)
