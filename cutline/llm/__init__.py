"""Prepare a text corpus for language model training: scoring, cleaning and packing.

The operators take a table of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string. Long text is never truncated.
* Every row is a document, even if its id is null or the row is a duplicate.
* Empty input produces an empty result with the usual schema.
* Extra columns never cause name collisions. Operators that return the documents themselves pass
  them through unchanged, and operators that return a report drop them.
"""
