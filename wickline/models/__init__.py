"""Regression models. A learner trains on ``label`` and ``inputs`` columns; the fitted model adds ``prediction``."""
