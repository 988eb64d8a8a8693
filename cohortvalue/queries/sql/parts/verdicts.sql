-- Winner verdicts at both grains.
SELECT 'daily' AS grain, * FROM $daily_winner_analysis
UNION ALL BY NAME
SELECT 'adgroup' AS grain, * FROM $adgroup_winner_analysis
