"""Readers and writers: typed table scans, feed pages, weather documents, sinks."""
