"""Utilities for reading inputs and writing outputs."""
