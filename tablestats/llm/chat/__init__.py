"""Repair conversation role sequences at minimum cost and render them as training text."""
