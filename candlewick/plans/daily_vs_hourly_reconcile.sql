-- needs: daily_bars, day_record
SELECT d.symbol, d.date, d.close AS daily_close, h.close AS hourly_close, d.close - h.close AS close_diff,
       d.volume AS daily_volume, h.volume AS hourly_volume, d.volume - h.volume AS volume_diff, h.bar_count
FROM daily_bars d JOIN day_record h ON d.symbol = h.symbol AND d.date = h.date
