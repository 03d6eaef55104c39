SELECT feed, day AS fetch_day, page_no, response_id, status,
       CASE WHEN status IS NULL THEN 'no answer'
            WHEN status <> 200 THEN 'HTTP status ' || status
            WHEN coalesce(body, '') = '' THEN 'empty body'
            WHEN NOT json_valid(body) THEN 'malformed JSON'
            WHEN json_type(body) <> 'OBJECT' THEN 'body is not an object'
            WHEN NOT json_exists(body, '$.results') THEN 'results is missing'
            ELSE 'results is not an array' END AS problem
FROM checked_answers
WHERE feed IN ('nested', 'flat') AND NOT is_good
