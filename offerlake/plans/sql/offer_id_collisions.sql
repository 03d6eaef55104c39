SELECT _id, count(DISTINCT nullif(lower(trim(all_offers.company, ' ')), '')) AS companies, count(*) AS offers,
       count(DISTINCT all_offers.feed)::INT AS feeds, kept.company AS kept_company
FROM all_offers
JOIN current_offers kept USING (_id)
GROUP BY _id, kept.company
HAVING companies > 1
