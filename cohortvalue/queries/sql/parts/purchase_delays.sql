-- Days to first purchase of matured late payers who paid.
SELECT first_purchase_date - report_date AS delay
FROM $matured_signups
WHERE user_type = 'lag_payer' AND eur_proceeds_d100 > 0 AND first_purchase_date IS NOT NULL
