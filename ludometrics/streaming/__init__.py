"""Continuously maintained daily revenue fact."""
