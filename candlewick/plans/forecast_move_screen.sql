-- needs: latest_prediction, clean_bars
SELECT p.symbol, p.model_name, p.datetime, p.predicted_close, b.close AS last_close,
       p.predicted_close - b.close AS move, abs(p.predicted_close - b.close) >= 20 AS flagged
FROM latest_prediction p
ASOF JOIN (SELECT symbol, datetime, close FROM clean_bars WHERE isfinite(close)) b
  ON p.symbol = b.symbol AND p.datetime > b.datetime
