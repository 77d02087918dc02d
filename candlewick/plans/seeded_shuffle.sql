-- needs: holdout_split
SELECT symbol, split, datetime,
       CAST(row_number() OVER (PARTITION BY symbol, split
            ORDER BY md5('0:' || symbol || ':' || CAST(epoch_us(datetime) // 1000000 AS VARCHAR)), datetime) AS INTEGER) AS rank
FROM holdout_split
