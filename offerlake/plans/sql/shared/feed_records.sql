-- Both feeds' records under shared column names.
SELECT 'nested' AS feed, record_id, fetch_day, source_id, publication_date AS published, name,
       coalesce(array_to_string([p.name FOR p IN locations IF p.name IS NOT NULL], ', '), '') AS place,
       [t.name FOR t IN tags] AS tags, company.name AS company, contents AS content
FROM nested_offers
UNION ALL
SELECT 'flat', record_id, fetch_day, source_id, date_posted, role, location, keywords, company_name, text
FROM flat_offers
