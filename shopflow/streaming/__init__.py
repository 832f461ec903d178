"""Structured Streaming jobs. Each reads its feed as a stream, keeps state and progress
in a checkpoint folder, and writes to a sink that tolerates retried micro-batches."""
