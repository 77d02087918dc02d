-- needs: finite_clean_bars
SELECT symbol, datetime,
       CASE WHEN r <= n - floor(3 * n / 10) THEN 'train'
            WHEN r <= n - floor(3 * n / 20) THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT symbol, datetime, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS r,
             count(*) OVER (PARTITION BY symbol) AS n FROM finite_clean_bars)
