WITH converters AS (SELECT * FROM $training_trials WHERE eur_proceeds_d8 > 0)
SELECT 'cell' AS level, product_name, signup_country_group, count(*) AS n_converters, avg(eur_proceeds_d8) AS mean_d8
FROM converters WHERE product_name IS NOT NULL AND signup_country_group IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
UNION ALL
SELECT 'product', product_name, NULL, count(*), avg(eur_proceeds_d8)
FROM converters WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'global', NULL, NULL, count(*), avg(eur_proceeds_d8) FROM converters
