"""Reusable DataFrame-to-DataFrame operators, independent of any input or output table."""
