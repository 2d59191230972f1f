"""Analysis of reported crimes by neighborhood."""
