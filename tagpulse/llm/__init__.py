"""Operators that prepare large text corpora for training language models.

Every operator takes and returns DataFrames and can be used on its own;
``reports`` applies them to a folder of tables, and ``corpus_pipeline.py`` at
the top of the repository chains five of them.
"""
