"""Reusable DataFrame transformations. None requires an entire group to fit in a single task."""
