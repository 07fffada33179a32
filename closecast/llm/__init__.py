"""Prepare a text corpus for language-model training: filter, deduplicate, score, mix and pack.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. These rules
apply to all operators, and each one documents any additional behavior:

* Null text is treated as an empty string, and texts are always processed in full.
* A document is identified by its ``doc_id`` and text. Reports have one row per input row, so
  duplicate rows get duplicate results. Rows with the same ID but different text are evaluated
  independently.
* A null ``doc_id`` has the lowest priority wherever IDs determine which document is retained.
* Other columns, whatever their names, are ignored by reports and passed through by filters.
* Empty input produces an empty result with the usual schema.
"""
