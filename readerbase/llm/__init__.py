"""Text corpus preprocessing for language model training.

The operators take and return DataFrames, and share these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Every input row is returned exactly once, with all its columns, unless documented otherwise. An
  output column overwrites any input column of the same name.
- IDs may be null or duplicated. Where an operator needs a numeric ID, a non-numeric one such as
  "a-1" is mapped to its 64-bit hash.

Nothing else in the library imports this package. See ``README.md`` in this directory for details.
"""
