"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a string ``text``, and share these conventions:

* A word is a run of characters other than space and U+0009 to U+000D. Null text has no words.
* Documents are keyed by both id and text, so null or duplicate ids are allowed.
* Texts are never truncated, and an empty DataFrame produces an empty result.
* Words, shingles and segments are compared by 64-bit hashes, and full texts by 128-bit hashes.
* Other columns are ignored, regardless of name. An operator that passes its input columns through
  overwrites any that share a name with a column it adds.
"""
