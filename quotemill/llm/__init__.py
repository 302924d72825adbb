"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this package. Its operators share three conventions:

- An operator that adds columns overwrites existing columns of the same name and preserves all others.
- A document's composite key is its id and text. Rows that match on both are the same document and get the
  same result; rows that only share an id are different documents. Null ids sort last.
- Inputs may be evaluated more than once, so they must be deterministic.
"""
