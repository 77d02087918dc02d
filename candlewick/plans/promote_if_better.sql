-- needs: clean_bar_forecasts
WITH trained AS (
  SELECT symbol, model_name, version,
         row_number() OVER (PARTITION BY symbol, model_name ORDER BY version DESC) AS r
  FROM models WHERE status = 'trained'
), pairs AS (
  SELECT symbol, model_name, max(version) FILTER (WHERE r = 1) AS candidate_version,
         max(version) FILTER (WHERE r = 2) AS incumbent_version
  FROM trained GROUP BY symbol, model_name
), cand AS (
  SELECT s.* FROM clean_bar_forecasts s JOIN pairs p
    ON s.symbol = p.symbol AND s.model_name = p.model_name AND s.version = p.candidate_version
), inc AS (
  SELECT s.* FROM clean_bar_forecasts s JOIN pairs p
    ON s.symbol = p.symbol AND s.model_name = p.model_name AND s.version = p.incumbent_version
), common AS (
  SELECT DISTINCT c.symbol, c.model_name, c.datetime FROM cand c
  JOIN inc i ON c.symbol = i.symbol AND c.model_name = i.model_name AND c.datetime = i.datetime
), cm AS (
  SELECT symbol, model_name, avg(e * e) AS candidate_mse FROM cand c
  WHERE EXISTS (SELECT 1 FROM common m WHERE m.symbol = c.symbol AND m.model_name = c.model_name AND m.datetime = c.datetime)
  GROUP BY symbol, model_name
), im AS (
  SELECT symbol, model_name, avg(e * e) AS incumbent_mse FROM inc c
  WHERE EXISTS (SELECT 1 FROM common m WHERE m.symbol = c.symbol AND m.model_name = c.model_name AND m.datetime = c.datetime)
  GROUP BY symbol, model_name
), n AS (SELECT symbol, model_name, count(*) AS common_hours FROM common GROUP BY symbol, model_name)
SELECT p.symbol, p.model_name, p.candidate_version, p.incumbent_version, cm.candidate_mse, im.incumbent_mse,
       coalesce(n.common_hours, 0) AS common_hours,
       CASE WHEN p.incumbent_version IS NULL THEN true
            WHEN n.common_hours IS NULL THEN false
            ELSE cm.candidate_mse < im.incumbent_mse END AS promote
FROM pairs p
LEFT JOIN cm ON p.symbol = cm.symbol AND p.model_name = cm.model_name
LEFT JOIN im ON p.symbol = im.symbol AND p.model_name = im.model_name
LEFT JOIN n ON p.symbol = n.symbol AND p.model_name = n.model_name
