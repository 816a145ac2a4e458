"""Text preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null ID.
- Empty input produces an empty result with the same output schema.
- Other columns are ignored, regardless of name. Columns listed in ``keep`` are passed through;
  on a name collision, the operator's output column takes precedence.
"""
