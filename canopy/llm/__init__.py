"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and a thin query over
the standard tables.  Nothing outside this subpackage imports it.
"""
