"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames, and `jobs` applies each one to its input table. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row produces one output row, so duplicate rows and null ids are preserved;
- other columns pass through, except that result columns overwrite input columns with the same name;
- empty input produces an empty result with the usual schema;
- offsets are zero-based code point indices, and end offsets are exclusive.
"""
