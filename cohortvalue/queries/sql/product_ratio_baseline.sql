WITH means AS (
    SELECT geo, count(*) AS n, round(avg(eur_proceeds_d8), 11) AS mean_d8 FROM $tiering_rows
    WHERE user_type = 'day0_payer' AND DATE '2025-03-20' - report_date BETWEEN 0 AND 179 GROUP BY ALL
), tiers AS (
    SELECT geo, CASE WHEN n >= 10 AND geo <> 'US-unknown' THEN tier WHEN is_us THEN 'us_other' ELSE 'other' END AS tier
    FROM means JOIN $tier_bands ON is_us = starts_with(geo, 'US-') AND mean_d8 > above AND mean_d8 <= up_to
    UNION ALL
    SELECT * FROM $fixed_groups
), payers AS (
    SELECT p.*, coalesce(tier, CASE WHEN user_id IS NOT NULL THEN 'other' END) AS country_group
    FROM $recent_day0_payers p LEFT JOIN tiers USING (geo)
), plain AS (
    SELECT product_name, coalesce(sum(eur_proceeds_d100), 0) / nullif(sum(eur_proceeds_d8), 0) AS product_ratio
    FROM payers WHERE age BETWEEN 101 AND 465 GROUP BY ALL
), cells AS (
    SELECT product_name, country_group,
           if(count(eur_proceeds_d8) < 100, product_ratio,
              coalesce(sum(eur_proceeds_d100), 0) / nullif(sum(eur_proceeds_d8), 0)) AS unfloored,
           if(unfloored < 1, 1, unfloored) AS ratio
    FROM payers JOIN plain USING (product_name)
    WHERE age BETWEEN 101 AND 465 AND country_group IS NOT NULL
    GROUP BY product_name, country_group, product_ratio
), products AS (
    SELECT product_name, avg(ratio) AS ratio FROM cells GROUP BY ALL
)
SELECT inference_date, user_id, product_name, eur_proceeds_d0, eur_proceeds_d100, product_ratio,
       eur_proceeds_d0 * coalesce(product_ratio, 1) AS calculated_d100,
       if(eur_proceeds_d8 < 0, 0, eur_proceeds_d8)
           * CASE WHEN cells.product_name IS NOT NULL THEN cells.ratio
                  WHEN products.product_name IS NOT NULL THEN products.ratio
                  ELSE (SELECT avg(ratio) FROM cells) END AS expected_proceeds_d100
FROM payers
LEFT JOIN plain USING (product_name)
LEFT JOIN cells USING (product_name, country_group)
LEFT JOIN products USING (product_name)
WHERE age = 0
