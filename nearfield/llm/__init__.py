"""Operators that turn a raw text corpus into training data.

Every operator takes a ``documents`` frame (``doc_id``, ``text`` and any other
columns) and returns a frame.  Nothing outside this subpackage imports it.
"""
