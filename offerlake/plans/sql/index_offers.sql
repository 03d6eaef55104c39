SELECT feed, record_id, fetch_day, date, name, location, tags, company, content, _id, description
FROM current_offers
