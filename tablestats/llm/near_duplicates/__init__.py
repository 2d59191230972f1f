"""Near-duplicate detection with HyperMinHash sketches, verified against the full shingle sets.

`classes` is the entry point. It uses `linking` for locality-sensitive hashing (LSH) over the sketch bands, `tiles` to
estimate and verify similarities, and `components` to compute connected components from the resulting edges.
"""
