"""Data sources and sinks: declared tables, message feeds, the CSV lake and databases."""
