SELECT * EXCLUDE (as_of) FROM $geo_tier_history WHERE as_of = '2025-01-01'
