"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the modules are independent of
each other apart from the helpers in ``texts`` and ``components``.
"""
