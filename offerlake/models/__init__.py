"""Regression models that predict ``salary`` from ``description`` and output a ``prediction`` column."""
