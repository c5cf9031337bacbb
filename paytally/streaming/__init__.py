"""Structured Streaming jobs. Each one writes its input exactly once across restarts."""
