"""Structured Streaming jobs that keep lap ranges, pit alerts, the race finder and staged samples current."""
