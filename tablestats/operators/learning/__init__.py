"""Data splitting, boosting, model evaluation and smoothing."""
