"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface; :mod:`fieldform.llm.queries` applies
them to a folder of corpus tables with production settings.
"""
