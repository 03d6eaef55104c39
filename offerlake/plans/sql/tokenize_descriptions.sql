SELECT line_no, words, len(words)::INT AS word_count
FROM tokenized
