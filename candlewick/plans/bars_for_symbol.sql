SELECT doc_id, symbol, date, time, OHLCV.open AS open, OHLCV.high AS high, OHLCV.low AS low,
       OHLCV.close AS close, OHLCV.volume AS volume
FROM stored_bars WHERE symbol = 'VELQ'
