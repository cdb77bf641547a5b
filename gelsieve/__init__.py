"""Screen gel formulations on Spark: enrich lab logs, select models, rank candidates."""

from gelsieve.settings import Settings

__all__ = ["Settings"]
