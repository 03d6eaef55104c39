-- How often each description uses each term that is not a stop word.
SELECT line_no, term, count(*) AS term_count
FROM (SELECT line_no, unnest(filtered_words) AS term FROM tokenized)
GROUP BY line_no, term
