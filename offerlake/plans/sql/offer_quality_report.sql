SELECT feed, fetch_day, count(*) AS offers,
       count(*) FILTER (published IS NULL) AS missing_date,
       count(*) FILTER (published IS NOT NULL AND date IS NULL) AS bad_date,
       count(*) FILTER (_id IS NULL) AS no_id,
       count(*) FILTER (coalesce(company, '') = '') AS no_company,
       count(*) FILTER (coalesce(location, '') = '') AS no_location,
       count(*) FILTER (regexp_full_match(coalesce(description, ''), '[\s\x0B]*')) AS no_text,
       count(*) FILTER (fetch_day - date::DATE > 7) AS late,
       count(*) FILTER (date::DATE > fetch_day) AS future
FROM all_offers
GROUP BY feed, fetch_day
