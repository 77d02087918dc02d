-- needs: clean_bars
SELECT symbol, datetime, 'hour' AS format, open, high, low, close, volume FROM clean_bars
