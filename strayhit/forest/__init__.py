"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) implemented as Spark jobs.

Every step operates on a *count table*: one row per distinct feature vector, with its row count in
`n`. The table is built in a single scan with map-side aggregation. Sampling, tree building, scoring
and computing the cutoff then cost the same for a trillion rows as for a million, and are
independent of row order and partitioning. Features must be numeric and non-null.
"""

from strayhit.forest.detection import Detection
from strayhit.forest.grouped import GroupedDetector
from strayhit.forest.model import Detector, Forest
from strayhit.forest.settings import (
    DEFAULT_CONTAMINATION,
    DEFAULT_FOREST,
    ForestSettings,
)

__all__ = [
    "DEFAULT_CONTAMINATION",
    "DEFAULT_FOREST",
    "Detection",
    "Detector",
    "Forest",
    "ForestSettings",
    "GroupedDetector",
]
