"""Tests for the kinemill package."""
