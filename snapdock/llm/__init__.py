"""Operators that turn a landed corpus into training data: filtering, deduplication, decontamination and packing.

Nothing else in the library depends on this package. ``queries`` applies each operator to a folder of tables.
"""
