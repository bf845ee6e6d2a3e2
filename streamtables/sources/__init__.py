"""Data sources and sinks: schemas, readers and atomically committed outputs."""
