"""Corpus preprocessing for language-model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets its own result, so duplicate rows produce duplicate results, and a null or
  duplicate ``doc_id`` is passed through.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names. Reports omit them, and functions that
  return the documents themselves preserve them.
"""
