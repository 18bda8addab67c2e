"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- Row-wise operators return all input rows, including duplicates, with their result columns
  added. An input column of the same name is replaced; all others pass through.
- Empty input produces an empty result with the usual output schema.
"""
