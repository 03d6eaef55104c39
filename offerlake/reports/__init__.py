"""Functions that build report tables from offers, API responses, ratings or scores."""
