-- needs: finite_clean_bars
WITH scaled AS (
  SELECT symbol, datetime,
         CASE WHEN max(close) OVER k = min(close) OVER k THEN 0.5
              ELSE (close - min(close) OVER k) / (max(close) OVER k - min(close) OVER k) END AS z
  FROM finite_clean_bars WINDOW k AS (PARTITION BY symbol))
SELECT symbol, datetime, lag(z, 24) OVER w AS x_first, lag(z, 1) OVER w AS x_last, z AS label
FROM scaled WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
QUALIFY row_number() OVER w > 24
