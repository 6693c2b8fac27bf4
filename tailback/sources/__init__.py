"""Batch and streaming readers for the traffic tables."""
