"""Operators that prepare a text corpus for training a language model.

They read `doc_id` and `text`, ignore all other columns and always process the full text.
"""
