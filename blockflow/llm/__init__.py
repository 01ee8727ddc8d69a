"""Prepare text corpora and embeddings for training language models.

Each operator takes and returns DataFrames; `queries` applies them to whole input tables. Nothing
else in the library imports this subpackage, so it can be left out of a deployment.
"""
