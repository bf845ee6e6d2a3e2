"""Run Structured Streaming queries and incrementally update tables from their micro-batches."""
