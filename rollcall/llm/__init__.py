"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated.
- A null ``doc_id`` is a valid id and sorts last.
- Rows with the same id but different text are distinct documents. When the id cannot break a tie, a hash of the
  text is used, so results never depend on row order.
- Extra columns do not affect the result, whatever their names. One named like an output column is overwritten.
- Empty input produces an empty result with the usual schema.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
