"""Data sources and sinks: files, tables, the search service and the language model."""
