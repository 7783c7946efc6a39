"""Preparation of text corpora for language-model training.

One module per operation; each works on whole tables of documents, pages or
vectors and keeps large groups of equal or similar rows spread over the
cluster.
"""
