-- Day-0 payer multipliers on every run date.
WITH training AS (
    SELECT * FROM $signups_per_run WHERE user_type = 'day0_payer' AND age >= 101
), cells AS (
    SELECT run_date, product_name, signup_country_group, count(eur_proceeds_d8) AS n_d8,
           coalesce(sum(eur_proceeds_d8), 0) AS sum_d8, coalesce(sum(eur_proceeds_d100), 0) AS sum_d100
    FROM training WHERE signup_country_group IS NOT NULL GROUP BY ALL
), products AS (
    SELECT run_date, product_name, sum(eur_proceeds_d8) AS d8, coalesce(sum(eur_proceeds_d100), 0) AS d100
    FROM training GROUP BY ALL
)
SELECT cells.*,
       CASE WHEN sum_d8 <> 0 THEN greatest(sum_d100 / sum_d8, 1) END AS cell_ratio,
       CASE WHEN d8 <> 0 THEN greatest(d100 / d8, 1) END AS product_ratio,
       if(n_d8 < 100, product_ratio, cell_ratio) AS d100_to_d8_ratio
FROM cells JOIN products USING (run_date, product_name)
