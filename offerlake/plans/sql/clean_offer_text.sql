SELECT feed, record_id,
       trim(regexp_replace(description, '[\s\x0B]+', ' ', 'g'), ' ') AS document,
       regexp_extract_all(document, '[\p{L}\p{N}]+|[^ ]') AS token,
       [w FOR w IN [regexp_replace(t, '\P{L}', '', 'g') FOR t IN token] IF w <> ''] AS normalized,
       [w FOR w IN normalized IF NOT list_contains(stop_list, lower(w))] AS tokens
FROM (SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list FROM all_offers)
