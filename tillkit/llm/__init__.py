"""Preparation of language-model training data: filters, near-duplicate joins, mixing and packing.

Every operator takes and returns DataFrames. Nothing else in the package imports this
subpackage.
"""
