"""Data sources and sinks: input schemas, file formats, message topics and stored tables."""
