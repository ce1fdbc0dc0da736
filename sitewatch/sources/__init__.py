"""Table readers, parsers of raw device formats, and sinks."""
