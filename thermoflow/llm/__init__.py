"""Preparing text corpora for training language models.

One module per operator; ``queries`` applies each of them to the stored
tables.  Nothing outside this subpackage imports it.
"""
