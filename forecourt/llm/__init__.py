"""Operators that turn a raw text corpus into training data for language models.

Each operator accepts any DataFrame with a text column and processes texts without truncation. Most
return the input with added columns: an input column with the same name as an output is replaced,
and all others pass through unchanged, regardless of name. Nothing else in the library imports this
package.
"""
