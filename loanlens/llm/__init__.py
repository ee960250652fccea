"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``loanlens.llm.jobs`` applies them to a table folder.
"""
