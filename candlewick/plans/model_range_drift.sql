-- needs: finite_clean_bars
WITH m AS (
  SELECT * FROM models WHERE status = 'trained'
  QUALIFY row_number() OVER (PARTITION BY symbol, model_name ORDER BY version DESC) = 1
), f AS (
  SELECT m.symbol, m.model_name, b.datetime, u.feature,
         CASE u.feature WHEN 'open' THEN b.open WHEN 'high' THEN b.high WHEN 'low' THEN b.low WHEN 'close' THEN b.close ELSE b.volume END
           NOT BETWEEN m.feature_min[u.i] AND m.feature_max[u.i] AS beyond
  FROM m JOIN finite_clean_bars b ON b.symbol = m.symbol AND b.datetime > m.trained_at,
       LATERAL (SELECT unnest(m.features) AS feature, generate_subscripts(m.features, 1) AS i) u
), h AS (
  SELECT symbol, model_name, datetime, bool_or(beyond) AS beyond, coalesce(bool_or(beyond AND feature = 'close'), false) AS close_beyond
  FROM f GROUP BY ALL
)
SELECT m.symbol, m.model_name, m.version, count(h.datetime) AS bars, count(*) FILTER (WHERE h.beyond) AS outside_bars,
       count(*) FILTER (WHERE h.close_beyond) AS outside_close_bars, min(h.datetime) FILTER (WHERE h.beyond) AS first_outside
FROM m LEFT JOIN h ON h.symbol = m.symbol AND h.model_name = m.model_name
GROUP BY ALL
