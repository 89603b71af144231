"""Analyses expressed as DataFrame transformations. None of them writes output."""
