"""Structured Streaming jobs: score, label and merge arriving rows, restartably."""
