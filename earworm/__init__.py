"""Spark jobs that generate track recommendations from listening history."""

from earworm.settings import Settings

__all__ = ["Settings"]
