"""Raw readers, table schemas and lake sinks."""
