"""Structured Streaming jobs; each has a batch twin it must equal once the stream is drained."""
