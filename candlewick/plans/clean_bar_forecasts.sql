-- needs: forecasts, clean_bars
-- Forecasts of hours with a clean bar, infinite closes included.
SELECT f.*, b.close, b.close - f.predicted_close AS e
FROM forecasts f JOIN clean_bars b ON f.symbol = b.symbol AND f.datetime = b.datetime
