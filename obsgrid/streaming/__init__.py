"""Streaming jobs that monitor a landing directory and incrementally update stored results."""
