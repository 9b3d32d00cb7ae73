"""Preparing large text collections for training language models.

Each module holds one operator with a general interface and the query that
applies it to a folder of tables.  Nothing outside this package imports it.
"""
