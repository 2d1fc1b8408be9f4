"""Recipes: standalone examples that each apply one building block to a full standard table.

Use them as a starting point when writing a normalization pipeline for a new source.
"""
