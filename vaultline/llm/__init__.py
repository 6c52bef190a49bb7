"""Preparing text for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents and works on whole texts and all
rows. A missing text counts as empty unless an operator says otherwise; columns
that an operator does not name are ignored, so they may have any name.
"""
