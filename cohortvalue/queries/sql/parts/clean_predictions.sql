-- Stored predictions with NaN as null.
SELECT * REPLACE (
    if(isnan(eur_marketing_spend), NULL, eur_marketing_spend) AS eur_marketing_spend,
    if(isnan(eur_proceeds_d0), NULL, eur_proceeds_d0) AS eur_proceeds_d0,
    if(isnan(eur_proceeds_d8), NULL, eur_proceeds_d8) AS eur_proceeds_d8,
    if(isnan(eur_proceeds_d100), NULL, eur_proceeds_d100) AS eur_proceeds_d100,
    if(isnan(expected_proceeds_d8), NULL, expected_proceeds_d8) AS expected_proceeds_d8,
    if(isnan(expected_proceeds_d100), NULL, expected_proceeds_d100) AS expected_proceeds_d100)
FROM stored_predictions
