"""Operators that turn raw pages and text into training data for language models.

They take and return DataFrames. *Documents* have ``doc_id`` and ``text``; *pages* have ``page_id``,
``url`` and ``html``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null id are processed normally, and duplicate rows produce duplicate results;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
