-- The last offer landed for each id, and every offer without one, with its tags as a set of skills.
SELECT *, coalesce(list_distinct([lower(trim(t, ' ')) FOR t IN tags IF trim(t, ' ') <> '']), []) AS skills
FROM all_offers
QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY fetch_day DESC, feed DESC, record_id DESC) = 1
