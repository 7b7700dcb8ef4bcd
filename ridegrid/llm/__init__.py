"""Preparing text for language-model training: filters, de-duplication, packing.

Each module holds one operator over a DataFrame; ``jobs`` applies them to the
tables of a folder. Nothing outside this package imports it.
"""
