WITH populations AS (
    SELECT 'all' AS population, * FROM $matured_signups
    UNION ALL
    SELECT user_type, * FROM $matured_signups WHERE user_type = 'day0_payer'
), growth AS (
    SELECT population, product_name, count(user_id) AS n_users, coalesce(sum(eur_proceeds_d8), 0) AS sum_d8,
           coalesce(sum(eur_proceeds_d100), 0) AS sum_d100, sum_d100 / nullif(sum_d8, 0) AS d100_to_d8_ratio
    FROM populations WHERE product_name IS NOT NULL GROUP BY population, product_name HAVING n_users >= 10
)
SELECT *, CASE WHEN row_number() OVER fastest <= 15 THEN row_number() OVER fastest END::INT AS top_position
FROM growth
WINDOW fastest AS (PARTITION BY population ORDER BY d100_to_d8_ratio DESC NULLS LAST, product_name)
