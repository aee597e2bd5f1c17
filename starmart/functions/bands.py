"""Binning of numeric values into labeled ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bands:
    """Labeled bins defined by ascending ``edges``, with one more label than edges.

    A value equal to an edge falls in the lower band if ``upper_inclusive``, else in the upper band.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    upper_inclusive: bool
    unknown: str = "Unknown"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bands need ascending edges and one label more than edges")

    def label(self, value: Column) -> Column:
        """Return the label of the value's band, or ``unknown`` for null."""
        band = when(value.isNull(), self.unknown)
        for edge, label in zip(self.edges, self.labels[:-1], strict=True):
            band = band.when(
                value <= edge if self.upper_inclusive else value < edge, label
            )
        return band.otherwise(self.labels[-1])
