"""Whole jobs composed from the operators, from tables or files in to tables or files out."""
