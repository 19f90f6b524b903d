"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- It returns every input row with its result columns added. These overwrite input columns of the same
  name; all other columns pass through unchanged, regardless of name.
- A null text is treated as empty, and empty input produces empty output.
- Texts are never truncated. A task holds a few megabytes of text at a time, or a single longer text.

The rest of the library does not depend on this package.
"""
