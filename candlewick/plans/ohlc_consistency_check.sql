-- needs: clean_bars
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)) THEN 'not_finite'
    WHEN low > high THEN 'low_above_high'
    WHEN open < low OR open > high THEN 'open_out_of_range'
    WHEN close < low OR close > high THEN 'close_out_of_range'
    WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM clean_bars)
WHERE reason IS NOT NULL
