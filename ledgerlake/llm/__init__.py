"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and reads only the columns it is
given by name, so further columns of the input, whatever they are called,
never matter.  ``queries`` applies each operator to the delivered tables.
"""
