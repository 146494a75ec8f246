"""Scalar column expressions and text parsers."""
