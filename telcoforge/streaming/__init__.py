"""Structured Streaming jobs over incrementally delivered feeds, and their
backfills (the final state of each stream computed from the delivery history)."""
