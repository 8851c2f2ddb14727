"""Structured Streaming jobs: refresh batches applied as their files arrive."""
