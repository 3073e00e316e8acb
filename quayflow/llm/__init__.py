"""Operators that prepare text for language-model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, or ``page_id``, ``url``
and ``html`` for web pages. Unless documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and text is never truncated.
* Each row is a separate document, even if its id is null or duplicated.
* Extra columns are ignored, regardless of name. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir`` so they survive executor loss.
"""
