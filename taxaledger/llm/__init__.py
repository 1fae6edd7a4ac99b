"""Text corpus preprocessing for language-model training.

Each operator takes DataFrames and returns a DataFrame, and `queries` applies the operators to a
directory of tables. Spark handles partitioning, grouping and joins; within each task, NumPy and
Arrow process one size-limited batch at a time.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- other columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
