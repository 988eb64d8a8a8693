WITH totals AS (
    SELECT channel_group, user_type, coalesce(sum(eur_proceeds_d100), 0) AS eur_proceeds_d100
    FROM $matured_signups WHERE channel_group IS NOT NULL GROUP BY ALL
)
SELECT *,
       100 * eur_proceeds_d100 / nullif(sum(eur_proceeds_d100) OVER (PARTITION BY channel_group), 0) AS proceeds_share
FROM totals
