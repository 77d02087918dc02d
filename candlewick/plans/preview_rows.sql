-- needs: clean_bars
SELECT * FROM clean_bars ORDER BY symbol, datetime LIMIT 5
