"""The nested size tiers of the scaling study."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIER_PERCENTS = (25, 75, 100)

# Collections held by each raw-text tier: 25 is novels, 75 adds comments and
# corpus, 100 adds wikipedia.
COLLECTION_TIERS = {
    25: ("novels",),
    75: ("novels", "comments", "corpus"),
    100: ("novels", "comments", "corpus", "wikipedia"),
}

COLLECTIONS = ("novels", "comments", "corpus", "wikipedia")


def tiers_holding(collection: Column, tiers: dict[int, tuple[str, ...]] = COLLECTION_TIERS) -> Column:
    """Array of the tiers whose collection list holds ``collection`` (empty if none)."""
    items = [F.when(collection.isin(list(members)), F.lit(tier)) for tier, members in sorted(tiers.items())]
    return F.filter(F.array(*items), lambda t: t.isNotNull())


def shard_cut(total: Column, percent: int) -> Column:
    """How many leading shards tier ``percent`` takes: ``max(1, floor(N * p / 100))``."""
    return F.greatest(F.lit(1), F.floor(total * F.lit(percent) / F.lit(100)).cast("bigint"))
