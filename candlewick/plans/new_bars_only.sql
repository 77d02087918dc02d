-- needs: clean_bars
SELECT * FROM clean_bars c
WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.symbol = c.symbol
                  AND s.date = strftime(c.datetime, '%Y-%m-%d') AND s.time = strftime(c.datetime, '%H:%M:%S'))
