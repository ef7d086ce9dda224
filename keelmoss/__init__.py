"""Biofouling exposure analytics for ship fleets, built on Apache Spark."""

from keelmoss.settings import Settings

__all__ = ["Settings"]
