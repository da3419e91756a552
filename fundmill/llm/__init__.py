"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. An operator that adds columns overwrites any of the
same name and leaves the rest unchanged. Text offsets are zero-based, in code points, and end-exclusive.
"""
