"""Operators that turn a raw text corpus into training data for language models.

The rest of specloom does not depend on this package. Unless an operator documents otherwise:

- It reads ``doc_id`` and ``text`` and ignores all other columns, regardless of name.
- A document is identified by the composite key of id and text, so ids may be null or duplicated. Every input row
  produces an output row, and rows with the same key produce the same result.
- Null text is treated as an empty string, and an empty input produces an empty result with the usual schema.
- Texts are never truncated. A task holds a fixed amount of text in memory at a time, or one text if that is longer.
  Oversized texts are processed in sections split at word boundaries, which does not affect the results.
"""
