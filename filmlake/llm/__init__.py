"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface and the job
that applies it to a folder of tables. Nothing outside this package imports
it, so it can be left out of an installation.
"""
