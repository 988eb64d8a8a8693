SELECT * EXCLUDE (basis) FROM $model_metrics WHERE basis = 'strict'
