"""Daily demand analysis for bike-share systems, with one model per system."""
