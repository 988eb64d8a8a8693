SELECT * EXCLUDE (basis, n_pairs) FROM $model_metrics WHERE basis = 'adgroup'
