-- needs: typed_bar_records
-- Valid bars, one per (symbol, datetime): the copy with the smallest (file_name, line_no).
SELECT symbol, datetime, open, high, low, close, volume
FROM typed_bar_records
WHERE valid
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY file_name, line_no) = 1
