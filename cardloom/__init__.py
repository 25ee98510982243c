"""Cardloom joins card transactions with their labels, cards, cardholders and categories on Apache Spark."""

from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import FusionError, Lookup
from cardloom.plans.enrichment import enrich, unify
from cardloom.sources.folder import SourceFolder

__all__ = ["FusionError", "Lookup", "SourceFolder", "enrich", "fuse", "unify"]
