"""Data sources and sinks: feed pages, the data lake, keyed tables, salary files and bulk files."""
