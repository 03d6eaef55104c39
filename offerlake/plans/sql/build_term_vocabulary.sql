SELECT term, term_index, total_count, doc_count
FROM vocabulary
