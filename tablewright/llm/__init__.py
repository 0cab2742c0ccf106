"""Corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames and follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- A word is a maximal run of characters other than the space and U+0009 to U+000D.
- Added columns overwrite input columns with the same name; all other columns pass through unchanged.
- Empty input produces an empty result with the usual output schema.
"""
