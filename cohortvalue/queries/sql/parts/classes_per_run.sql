-- Late payers' purchase classes on every run date.
WITH training AS (
    SELECT run_date, horizon, product_name, if(horizon = 8, eur_proceeds_d8, eur_proceeds_d100) AS proceeds,
           CASE WHEN proceeds <= 0 THEN 'no_purchase' WHEN product_name IS NOT NULL THEN product_name
                WHEN proceeds > 0 THEN 'unknown_product' ELSE 'no_purchase' END AS class_name
    FROM (SELECT run_date, unnest([8, 100]) AS horizon FROM $run_dates)
    JOIN $clean_signups ON report_date BETWEEN run_date - horizon - 180 AND run_date - horizon - 1
    WHERE user_type = 'lag_payer'
), classes AS (
    SELECT run_date, horizon, class_name, count(*) AS n_rows,
           avg(proceeds) FILTER (proceeds > 0 AND product_name = class_name) AS product_mean
    FROM training GROUP BY ALL
), overall AS (
    SELECT run_date, horizon, count(*) AS n_all, avg(proceeds) FILTER (proceeds > 0) AS overall_mean
    FROM training GROUP BY ALL
), prices AS (
    SELECT sku AS class_name, min(if(isnan(price), NULL, price)) AS price
    FROM product_dim WHERE is_purchasable GROUP BY ALL
)
SELECT run_date, horizon, class_name,
       (row_number() OVER (PARTITION BY run_date, horizon ORDER BY class_name) - 1)::INT AS class_index,
       n_rows, n_rows / n_all AS share,
       if(class_name = 'no_purchase', 0, coalesce(product_mean, price, overall_mean, 0)) AS class_value
FROM classes JOIN overall USING (run_date, horizon) LEFT JOIN prices USING (class_name)
