SELECT folders.feed, strftime(folders.fetch_day, '%Y%m%d') AS day_key, count(record_id) AS offers,
       count(_id) AS with_id, count(DISTINCT _id) AS distinct_ids, max(date) AS newest
FROM (SELECT unnest(['nested', 'flat']) AS feed, fetch_day FROM (SELECT DISTINCT fetch_day FROM all_offers)) folders
LEFT JOIN all_offers USING (feed, fetch_day)
GROUP BY folders.feed, folders.fetch_day
