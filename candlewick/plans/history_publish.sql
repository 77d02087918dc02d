-- needs: intraday_entries
SELECT payload_id, symbol,
       CAST(row_number() OVER (PARTITION BY payload_id
            ORDER BY try_strptime(datetime, '%Y-%m-%d %H:%M:%S') ASC NULLS FIRST, datetime) - 1 AS INTEGER) AS position,
       datetime, open, high, low, close, volume
FROM intraday_entries WHERE market = 'USD'
