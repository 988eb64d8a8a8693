-- Day-0 payers of any date, forecast with the multipliers of the scoring day.
WITH cells AS (
    SELECT product_name, signup_country_group, d100_to_d8_ratio AS ratio FROM $day0_multipliers
), products AS (
    SELECT product_name, avg(ratio) AS ratio FROM cells GROUP BY ALL
)
SELECT payers.*,
       CASE WHEN cells.product_name IS NOT NULL THEN 'cell'
            WHEN products.product_name IS NOT NULL THEN 'product' ELSE 'global' END AS ratio_source,
       CASE ratio_source WHEN 'cell' THEN cells.ratio WHEN 'product' THEN products.ratio
            ELSE overall.ratio END AS d100_to_d8_ratio,
       if(eur_proceeds_d8 < 0, 0, eur_proceeds_d8) AS expected_proceeds_d8,
       expected_proceeds_d8 * d100_to_d8_ratio AS expected_proceeds_d100
FROM $grouped_signups payers
LEFT JOIN cells USING (product_name, signup_country_group)
LEFT JOIN products USING (product_name)
JOIN (SELECT avg(ratio) AS ratio FROM cells) overall ON true
WHERE user_type = 'day0_payer'
