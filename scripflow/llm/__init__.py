"""Operators that turn a raw text corpus into training data for language models.

They take a `documents` DataFrame with an integer `doc_id` and a `text` column. Unless documented
otherwise:

- Reports have one row per input row, so duplicate rows produce duplicate results and an empty
  input produces an empty report.
- Null text is treated as an empty string, and text is never truncated.
- Operators read only the columns they document. Reports drop any other columns and filters pass
  them through unchanged, so extra columns never cause name collisions.

Nothing else in the library depends on this package.
"""
