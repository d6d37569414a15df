"""Streaming jobs that process new files and rows incrementally and checkpoint their progress between runs."""
