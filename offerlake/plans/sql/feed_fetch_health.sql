SELECT feed, day, count(*) AS answers, count(*) FILTER (status IS DISTINCT FROM 200) AS http_errors,
       count(*) FILTER (status = 200 AND NOT is_good) AS bad_bodies, count(*) FILTER (is_good) AS good,
       count(DISTINCT page_no) AS pages, pages - count(DISTINCT page_no) FILTER (is_good) AS lost_pages
FROM checked_answers
GROUP BY feed, day
