"""Lap-time and podium models: recipes, training, scoring and evaluation."""
