"""Structured Streaming jobs. Each processes all available input, checkpoints and stops."""
