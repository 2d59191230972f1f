"""Analysis of national exam results."""
