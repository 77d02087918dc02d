-- needs: new_bars_only
SELECT symbol, strftime(datetime, '%Y-%m-%d') AS date, strftime(datetime, '%H:%M:%S') AS time,
       {'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume} AS OHLCV
FROM new_bars_only
