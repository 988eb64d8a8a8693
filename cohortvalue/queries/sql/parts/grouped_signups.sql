-- Signups with their country group as of the scoring day.
SELECT s.*, coalesce(t.signup_country_group, CASE WHEN user_id IS NOT NULL THEN 'other' END) AS signup_country_group
FROM $clean_signups s LEFT JOIN $geo_revenue_tiers t USING (geo)
