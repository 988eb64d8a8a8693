WITH means AS (
    SELECT run_date AS as_of, geo, count(*) AS n_rows, avg(eur_proceeds_d8) AS mean_d8
    FROM $run_dates JOIN $tiering_rows ON report_date BETWEEN run_date - 179 AND run_date
    GROUP BY ALL
)
SELECT means.*,
       CASE WHEN n_rows >= 10 AND geo <> 'US-unknown' THEN tier WHEN is_us THEN 'us_other'
            ELSE 'other' END AS signup_country_group
FROM means JOIN $tier_bands
  ON is_us = starts_with(geo, 'US-') AND round(mean_d8, 11) > above AND round(mean_d8, 11) <= up_to
UNION ALL
SELECT run_date, geo, NULL, NULL, signup_country_group FROM $run_dates, $fixed_groups
