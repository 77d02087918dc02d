-- needs: intraday_entries
SELECT payload_id, symbol, datetime, open, high, low, close, volume FROM intraday_entries
