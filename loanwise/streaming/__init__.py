"""Structured Streaming jobs: landing the raw loan feed and scoring it."""
