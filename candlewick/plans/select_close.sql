-- needs: clean_bars
SELECT symbol, datetime, close FROM clean_bars
