-- Monthly subsidy per child.
SELECT *
FROM (VALUES ('Infant', 1100), ('Toddler', 900), ('Preschool', 700), ('Kindergarten', 500), ('School-Age', 300))
    AS card(age_band, rate)
