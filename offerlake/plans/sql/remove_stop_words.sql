SELECT line_no, filtered_words, (len(words) - len(filtered_words))::INT AS removed
FROM tokenized
