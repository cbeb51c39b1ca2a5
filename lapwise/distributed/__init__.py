"""Skew-resistant primitives for data dominated by a single race, site or team."""
