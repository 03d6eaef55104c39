WITH RECURSIVE sightings AS (
    SELECT feed, source_id, _id, min(fetch_day) AS first_seen FROM all_offers WHERE _id IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT a._id AS origin, b._id AS target FROM sightings a JOIN sightings b USING (feed, source_id)
),
reaches AS (
    SELECT DISTINCT _id, _id AS reached FROM sightings
    UNION
    SELECT _id, target FROM reaches JOIN links ON origin = reached
)
SELECT reaches._id, min(reached) AS group_id, count(DISTINCT reached) AS group_size, min(first_seen) AS first_seen
FROM reaches JOIN sightings ON sightings._id = reached
GROUP BY reaches._id
