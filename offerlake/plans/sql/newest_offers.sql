SELECT row_number() OVER (ORDER BY date DESC, feed, record_id)::INT AS rank, feed, record_id, date, name, company, location
FROM current_offers
WHERE date IS NOT NULL
QUALIFY rank <= 50
