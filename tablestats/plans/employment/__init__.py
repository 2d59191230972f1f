"""Monthly labour statistics by area."""
