-- Countries whose group does not depend on revenue.
SELECT * FROM (VALUES
    ('IN', 'in'), ('DE', 'de_at'), ('AT', 'de_at'), ('GB', 'gb_ca_au'), ('CA', 'gb_ca_au'), ('AU', 'gb_ca_au')
) AS fixed(geo, signup_country_group)
