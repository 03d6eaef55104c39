-- Each mean-salary description's tokens, with and without stop words.
SELECT line_no,
       CASE WHEN job_description = '' THEN ['']
            WHEN regexp_full_match(job_description, '[\s\x0B]+') THEN []
            ELSE regexp_split_to_array(regexp_replace(lower(job_description), '[\s\x0B]+$', ''), '[\s\x0B]')
       END AS words,
       [w FOR w IN words IF NOT list_contains(stop_list, w)] AS filtered_words
FROM (SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list FROM salary_averages)
