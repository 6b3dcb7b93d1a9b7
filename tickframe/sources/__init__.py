"""Data sources and sinks: topics, the raw lake, serving tables and databases."""
