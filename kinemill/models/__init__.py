"""Fit, save and load the posture and baseline models, and apply them to windowed data."""
