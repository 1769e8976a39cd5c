"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a long ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through unchanged, except that output columns replace any of the same name.
- Null or duplicate ``doc_id`` values are allowed; every input row produces one output row.
- An empty input produces an empty result.
"""
