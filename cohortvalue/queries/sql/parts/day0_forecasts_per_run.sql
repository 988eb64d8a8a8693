-- Every run date's day-0 payers, forecast with that date's multipliers.
WITH cells AS (
    SELECT run_date, product_name, signup_country_group, d100_to_d8_ratio AS ratio FROM $multipliers_per_run
), products AS (
    SELECT run_date, product_name, avg(ratio) AS ratio FROM cells GROUP BY ALL
), overall AS (
    SELECT run_date, avg(ratio) AS ratio FROM cells GROUP BY ALL
), payers AS (
    SELECT * FROM $signups_per_run WHERE user_type = 'day0_payer'
)
SELECT payers.*,
       CASE WHEN cells.run_date IS NOT NULL THEN 'cell'
            WHEN products.run_date IS NOT NULL THEN 'product' ELSE 'global' END AS ratio_source,
       CASE ratio_source WHEN 'cell' THEN cells.ratio WHEN 'product' THEN products.ratio
            ELSE overall.ratio END AS d100_to_d8_ratio,
       if(eur_proceeds_d8 < 0, 0, eur_proceeds_d8) AS expected_proceeds_d8,
       expected_proceeds_d8 * d100_to_d8_ratio AS expected_proceeds_d100
FROM payers
LEFT JOIN cells USING (run_date, product_name, signup_country_group)
LEFT JOIN products USING (run_date, product_name)
LEFT JOIN overall USING (run_date)
WHERE age = 0 AND run_date IN (SELECT run_date FROM payers WHERE age >= 101)
