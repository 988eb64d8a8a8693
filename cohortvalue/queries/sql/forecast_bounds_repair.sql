WITH steps AS (
    SELECT *, user_type IN ('lag_payer', 'other') AS is_late,
           coalesce(least(expected_proceeds_d8, expected_proceeds_d100) < 0, false) AS was_clipped,
           if(expected_proceeds_d8 < 0, 0, expected_proceeds_d8) AS clipped_d8,
           if(expected_proceeds_d100 < 0, 0, expected_proceeds_d100) AS clipped_d100,
           coalesce(is_late AND clipped_d8 < eur_proceeds_d0, false) AS raised_d8,
           if(raised_d8, eur_proceeds_d0, clipped_d8) AS final_d8,
           coalesce(is_late AND clipped_d100 < final_d8, false) AS raised_d100
    FROM $clean_predictions
)
SELECT user_id, inference_date, user_type, eur_proceeds_d0, final_d8 AS expected_proceeds_d8,
       if(raised_d100, final_d8, clipped_d100) AS expected_proceeds_d100, was_clipped, raised_d8, raised_d100
FROM steps
