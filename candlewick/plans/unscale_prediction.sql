-- needs: finite_clean_bars
WITH m AS (
  SELECT symbol, model_name, version, trained_at,
         feature_min[list_position(features, 'close')] AS lo, feature_max[list_position(features, 'close')] AS hi
  FROM models WHERE status = 'trained' AND list_position(features, 'close') IS NOT NULL
), z AS (
  SELECT m.symbol, m.model_name, m.version, b.datetime, m.lo, m.hi,
         CASE WHEN m.hi = m.lo THEN 0.5 ELSE (b.close - m.lo) / (m.hi - m.lo) END AS scaled_close
  FROM m JOIN finite_clean_bars b ON b.symbol = m.symbol AND b.datetime > m.trained_at
)
SELECT symbol, model_name, version, datetime, scaled_close, lo + scaled_close * (hi - lo) AS restored_close FROM z
