"""Spark jobs that turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- All input rows and columns are preserved, and output columns are appended. An input column with the same name
  as an output column is overwritten; no other column names are reserved.
- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows each get a result, and empty input produces an empty table with the same output schema.
"""
