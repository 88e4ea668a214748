"""Prepare text and chat logs as LLM training data. The rest of the library does not import this package."""
