"""Operators that prepare text for training language models: scoring, filtering, deduplication and encoding.

All operators take a DataFrame with a text column and follow these conventions unless documented otherwise:

- Null text is treated as an empty string; nulls in other columns are preserved.
- Texts are processed in full. Task memory scales with the longest text, not the partition size.
- Each input row produces one output row, so duplicates are preserved and empty input yields empty output.
- An output column overwrites any input column of the same name. Other columns are unchanged.
"""
