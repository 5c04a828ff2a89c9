"""Operators for preparing text corpora for language-model training.

Each module holds one operator and the ready-made job that applies it to a
folder of tables.  Operators take the names of the id and text columns, read
no other columns, and return only the columns their docstrings list, so extra
columns of any name do no harm.
"""
