"""Reports kept current as new files of a table arrive, with Structured Streaming."""
