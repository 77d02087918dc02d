-- needs: daily_entries
SELECT payload_id, symbol, date, open, high, low, close, volume, cap FROM daily_entries
