"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators take DataFrames with ``doc_id`` and ``text`` columns
(or pages, or embeddings) and follow these conventions unless documented otherwise:

- null text is treated as an empty string, invalid UTF-8 bytes are treated as U+FFFD, and text is never truncated;
- duplicate input rows are preserved in the output, and empty input produces an empty result;
- an input column with the same name as an output column is overwritten; other extra columns have no effect.
"""
