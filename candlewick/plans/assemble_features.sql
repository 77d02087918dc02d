-- needs: daily_bars
SELECT symbol, date, [open, high, low, close, volume, cap] AS features FROM daily_bars
