"""Structured Streaming jobs that incrementally update results as posts, reactions and sessions arrive."""
