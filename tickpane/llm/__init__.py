"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as DataFrame functions. ``kernels`` contains the array algorithms
run in tasks, ``support`` contains shared utilities, and ``queries`` applies operators to stored tables.
"""

from tickpane.session import pickle_module_by_value

pickle_module_by_value(__name__)
