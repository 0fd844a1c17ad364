"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. All its operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a document. IDs may be null or duplicated, and per-document results have one row per input row.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not use are ignored, regardless of name. Filters pass them through unchanged.
"""
