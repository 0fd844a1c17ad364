"""Activity categories derived from the first three characters of a NAICS industry code."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.functions.missing import text_or_null

CATEGORIES = ("Dining", "Education", "Health", "Maintenance", "Recreation")

# NAICS subsector -> label, matching the published flow tables. They misspell the label for 449, which leaves furniture
# and appliance stores uncategorized. The typo is kept so that new months remain comparable; CORRECTED fixes it.
SUBSECTOR_LABELS = {
    "445": "Maintenance",
    "449": "Matainance",
    "455": "Maintenance",
    "456": "Health",
    "458": "Maintenance",
    "459": "Maintenance",
    "611": "Education",
    "621": "Health",
    "622": "Health",
    "623": "Health",
    "624": "Health",
    "711": "Recreation",
    "712": "Recreation",
    "713": "Recreation",
    "722": "Dining",
    "811": "Maintenance",
    "812": "Maintenance",
    "813": "Maintenance",
}


def naics_prefix(code: Column) -> Column:
    """Return the first three characters of the raw NAICS code, or null if the code is missing."""
    return F.substring(text_or_null(code.cast("string")), 1, 3)


@dataclass(frozen=True)
class Taxonomy:
    """A mapping from NAICS prefixes to labels, and the subset of labels used as categories."""

    labels: Mapping[str, str]
    categories: tuple[str, ...] = CATEGORIES

    def label(self, prefix: Column) -> Column:
        """Map a prefix to its label, falling back to the prefix itself if it is unmapped."""
        return F.coalesce(
            self._recode(prefix, sorted(set(self.labels.values()))), prefix
        )

    def category(self, code: Column) -> Column:
        """Map a full NAICS code to its category, or null if it has none."""
        return self._recode(F.substring(code.cast("string"), 1, 3), self.categories)

    def _recode(self, prefix: Column, labels: Iterable[str]) -> Column:
        recoded = F.when(F.lit(False), F.lit(None).cast("string"))
        for label in labels:
            recoded = recoded.when(
                prefix.isin(
                    [key for key, value in self.labels.items() if value == label]
                ),
                label,
            )
        return recoded


PUBLISHED = Taxonomy(SUBSECTOR_LABELS)
CORRECTED = Taxonomy({**SUBSECTOR_LABELS, "449": "Maintenance"})
