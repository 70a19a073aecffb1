"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator as a Spark job. ``common`` contains shared transformations, and
``kernels`` contains the vectorized code that runs inside a task on a bounded chunk of the data.

Operators read only the columns listed in their docstrings, usually ``doc_id`` and ``text``, so
extra columns never conflict, whatever their names. Invalid UTF-8 bytes are treated as U+FFFD.
Intermediate results are written to ``spark.checkpoint.dir`` and survive executor loss.
"""
