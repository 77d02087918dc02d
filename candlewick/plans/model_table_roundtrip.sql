SELECT symbol, model_name, version, architecture, time_step, features, feature_min, feature_max, epochs, trained_at
FROM models WHERE status = 'trained'
QUALIFY row_number() OVER (PARTITION BY symbol, model_name ORDER BY version DESC) = 1
