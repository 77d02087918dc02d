-- needs: typed_bar_records
SELECT symbol, datetime, count(*) AS copies, count(DISTINCT row(open, high, low, close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close, first(close ORDER BY file_name, line_no) AS kept_close
FROM typed_bar_records WHERE valid
GROUP BY symbol, datetime
HAVING count(DISTINCT row(open, high, low, close, volume)) >= 2
