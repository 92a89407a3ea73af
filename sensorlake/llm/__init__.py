"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

* Null text is treated as an empty string, and texts are always processed in full.
* Each input row produces its own result, so duplicates are preserved and empty input produces
  empty output. IDs may be null or duplicated.
* An operator either returns only its documented columns or appends them to its input, replacing
  any column of the same name. No other input column affects the result.
"""
