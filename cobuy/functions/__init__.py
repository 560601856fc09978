"""Column expressions shared by the operators: strict parsing and text rendering."""

from cobuy.functions.parse import finite_number, integer_text, strip_space

__all__ = ["finite_number", "integer_text", "strip_space"]
