"""Reusable DataFrame transformations that stay parallel regardless of key skew."""
