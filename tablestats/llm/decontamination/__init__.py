"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

`embedding` hashes sequences so that those close in edit distance tend to collide, `index` uses the hashes to find
candidate matches, `distance` verifies the candidates, and `leaks` runs the search over a corpus.
"""
