"""Reusable DataFrame-to-DataFrame operators. Most accept grouping columns through `by`."""
