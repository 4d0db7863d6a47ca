"""Table scans, file scans and sinks."""
