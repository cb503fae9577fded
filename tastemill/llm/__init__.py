"""Operators that turn a corpus into training data for a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
- Rows with a null ``doc_id`` are dropped, since no result could reference them.
- Columns that an operator does not use are ignored, regardless of their names. Results are keyed by ``doc_id``.
- Empty input produces an empty result with the usual schema.

Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
