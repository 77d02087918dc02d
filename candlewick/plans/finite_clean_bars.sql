-- needs: clean_bars
SELECT * FROM clean_bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
