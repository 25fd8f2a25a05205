"""Operators that prepare text corpora for language-model training.

Each module is one operator on a documents (or pages) DataFrame together with
the job that applies it to the tables folder.  Nothing else in the library
imports this subpackage.
"""
