SELECT record_id, fetch_day, date, name, location, tags, company, content, _id, description
FROM all_offers
WHERE feed = 'flat'
