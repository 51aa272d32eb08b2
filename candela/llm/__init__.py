"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames; :mod:`candela.llm.jobs`
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
