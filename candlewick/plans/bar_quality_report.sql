-- needs: typed_bar_records
WITH per_hour AS (
  SELECT symbol, datetime, count(*) AS nrows, count(*) FILTER (WHERE valid) AS valid_rows,
         count(DISTINCT CASE WHEN valid THEN row(open, high, low, close, volume) END) AS versions
  FROM typed_bar_records GROUP BY symbol, datetime)
SELECT symbol, sum(nrows)::BIGINT AS rows, (sum(nrows) - sum(valid_rows))::BIGINT AS invalid_rows,
       sum(valid_rows)::BIGINT AS valid_rows, count(*) FILTER (WHERE valid_rows > 0) AS hours,
       (sum(valid_rows) - count(*) FILTER (WHERE valid_rows > 0))::BIGINT AS repeat_rows,
       count(*) FILTER (WHERE versions > 1) AS conflicting_hours
FROM per_hour GROUP BY symbol
