-- needs: finite_clean_bars
SELECT symbol, datetime, x, label FROM (
  SELECT symbol, datetime, close AS label,
         row_number() OVER w AS i,
         list([open, high, low, close, volume]) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x
  FROM finite_clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime))
WHERE i > 24
