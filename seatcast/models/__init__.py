"""Regression models: boosted trees that accept missing features and row weights."""
