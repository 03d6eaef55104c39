"""The daily stages as Structured Streaming queries.

Offers and scores can arrive arbitrarily late and must still be processed, so no query sets a
watermark. Each query resumes from its checkpoint without dropping or duplicating rows.
"""
