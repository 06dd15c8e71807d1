"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Text operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently (``corpus.documents``):

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` cannot be identified and are dropped, and rows sharing a ``doc_id`` are one document;
- extra columns are never read by accident, regardless of their names;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
