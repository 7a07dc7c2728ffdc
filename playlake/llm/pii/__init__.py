"""PII detection and masking using only built-in Spark functions.

`candidates` generates candidate spans and their features, `detector` trains a classifier on them
and applies it to a corpus, and `examples` generates synthetic training texts for use when no
annotated data is available.
"""
