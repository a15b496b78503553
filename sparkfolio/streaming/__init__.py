"""Structured Streaming jobs: incremental counts that survive restarts."""
