"""Structured Streaming jobs on live readings and uploads."""
