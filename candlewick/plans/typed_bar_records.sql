-- Every landed bar row typed, with valid = symbol, datetime and all five measures parse.
SELECT file_name, line_no, symbol, received_at,
       @datetime(datetime) AS datetime,
       @measure(open) AS open, @measure(high) AS high, @measure(low) AS low,
       @measure(close) AS close, @measure(volume) AS volume,
       (symbol IS NOT NULL AND @datetime(datetime) IS NOT NULL AND @measure(open) IS NOT NULL
        AND @measure(high) IS NOT NULL AND @measure(low) IS NOT NULL AND @measure(close) IS NOT NULL
        AND @measure(volume) IS NOT NULL) AS valid
FROM bar_records
