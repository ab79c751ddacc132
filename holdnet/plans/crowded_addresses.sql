-- Addresses shared by two or more distinct persons.
SELECT address_id, count(DISTINCT person_id) AS n_persons
FROM person_addresses GROUP BY address_id HAVING count(DISTINCT person_id) >= 2
