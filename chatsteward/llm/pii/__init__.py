"""Detect and mask PII with weak supervision, using only DataFrame expressions.

`kinds` defines the candidate patterns, `labelers` votes on each candidate span using a `gazetteer`, `label_model`
estimates labeler reliability from the votes alone, and `spans` applies the resulting classifier.
"""
