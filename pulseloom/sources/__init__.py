"""Storage and I/O: tables, the message log, sinks and offset tracking."""
