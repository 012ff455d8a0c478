"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Every operator takes DataFrames and reads only its documented columns, so extra columns never cause
name collisions. Operators that filter or rewrite documents preserve the input columns. Empty input
produces empty output.
"""
