-- needs: finite_clean_bars
SELECT symbol, datetime,
       CASE WHEN row_number() OVER w > count(*) OVER (PARTITION BY symbol) - floor(count(*) OVER (PARTITION BY symbol) / 5)
            THEN 'validation' ELSE 'train' END AS split
FROM finite_clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
