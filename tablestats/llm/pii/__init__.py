"""Finding and masking personal data by weak supervision, with native expressions only.

`labelers` proposes spans and votes on them, `model` learns from the votes, and `detector` runs both over a corpus.
"""
