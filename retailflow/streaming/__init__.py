"""Structured Streaming jobs: running aggregates, message decoding and the
continuous order flow. Each job checkpoints its offsets and state, so a
restart continues where it stopped without losing or repeating input."""
