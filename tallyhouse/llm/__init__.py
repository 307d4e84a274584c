"""Training data preparation for language models: filtering, deduplication, redaction and mixing.

Nothing else in the library imports this package.
"""
