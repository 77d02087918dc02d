-- needs: intraday_entries
SELECT payload_id, symbol, datetime, open, high, low, close, volume FROM intraday_entries
WHERE payload_id IN (SELECT payload_id FROM intraday_entries GROUP BY payload_id HAVING count(*) >= 2)
QUALIFY row_number() OVER (PARTITION BY payload_id
        ORDER BY try_strptime(datetime, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, datetime DESC) = 2
