"""Training-data operators: sanitising, de-duplicating, searching, mixing, packing and storing text at scale.

Each operator is a module with a function from DataFrames to DataFrames;
``jobs`` applies them to the tables of a folder.
"""
