"""Isobeat: a Spark warehouse for studying how street crime varies with weather and location."""

from isobeat.rules import Rules
from isobeat.warehouse.model import Warehouse

__all__ = ["Rules", "Warehouse"]
