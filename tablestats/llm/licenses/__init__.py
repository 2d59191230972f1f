"""Finding licence notices with a positional index of their rarest words, with native expressions only."""
