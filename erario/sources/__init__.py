"""Data sources and sinks: the API, the lake and the warehouse."""
