"""Structured Streaming jobs: landing topic records, publishing readings and
keeping the trailing traffic ratio current."""
