WITH runs AS (
    SELECT dense_rank() OVER (ORDER BY date_trunc('quarter', predicted_at))::INT AS publication,
           inference_date, predicted_at, count(*) AS n_rows,
           coalesce(sum(expected_proceeds_d8), 0) AS expected_proceeds_d8,
           coalesce(sum(expected_proceeds_d100), 0) AS expected_proceeds_d100
    FROM $clean_predictions
    GROUP BY inference_date, predicted_at
), published AS (
    SELECT * FROM runs
    QUALIFY predicted_at = max(predicted_at) OVER (PARTITION BY publication, inference_date)
)
SELECT *, lag(predicted_at) OVER by_date AS replaced_run_at,
       n_rows - lag(n_rows) OVER by_date AS n_rows_change,
       expected_proceeds_d8 - lag(expected_proceeds_d8) OVER by_date AS expected_proceeds_d8_change,
       expected_proceeds_d100 - lag(expected_proceeds_d100) OVER by_date AS expected_proceeds_d100_change
FROM published
WINDOW by_date AS (PARTITION BY inference_date ORDER BY publication)
