SELECT place, location AS country,
       CASE WHEN keyword_country IS NOT NULL THEN 'keyword'
            WHEN regexp_matches(place, state_codes) THEN 'state'
            ELSE 'segment' END AS rule,
       CASE WHEN keyword_country = 'USA' THEN NOT regexp_matches(lower(place), '(^|[^a-z])(united states|us|usa|u\.s\.)($|[^a-z])')
            WHEN keyword_country = 'UK' THEN NOT regexp_matches(lower(place), '(^|[^a-z])(united kingdom|uk)($|[^a-z])')
            WHEN keyword_country = 'Remote' THEN NOT regexp_matches(lower(place), '(^|[^a-z])remote($|[^a-z])')
            ELSE regexp_matches(place, state_codes)
                 AND NOT regexp_matches(place, '(^|[^A-Za-z])(' || state_codes || ')($|[^A-Za-z])') END AS suspect,
       count(*) AS offers
FROM all_offers
WHERE place IS NOT NULL
GROUP BY place, location, keyword_country, state_codes
