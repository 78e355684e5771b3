"""Streaming jobs and stateful processors."""
