"""Current version of each match.

Match deliveries are cumulative: a match_id arrives several times (before
kick-off without a score, with the result, with corrections), sometimes as an
exact repeat. The current version of a match is its row with the greatest
``loaded_at``; rows equal in (match_id, loaded_at) are copies.

The pick is an aggregate, ``max(struct(loaded_at, ...))`` per match_id, not a
window: Spark combines it map-side before the shuffle, so even a match_id
delivered millions of times moves one row per map task. Because the struct
holds text, Spark runs it as a sort-based aggregate; that costs a sort per
task but keeps the map-side reduction, which a max(loaded_at) followed by a
join back to the rows would give up for the hottest match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a current match version that most version-aware jobs read.
CORE_MATCH_COLUMNS = ("competition", "date", "round", "home_team", "away_team", "home_score", "away_score")


def latest_versions(matches: DataFrame, columns: Sequence[str] = CORE_MATCH_COLUMNS,
                    with_version_count: bool = False) -> DataFrame:
    """One row per match_id: its latest delivered version of ``columns``.

    With ``with_version_count`` an ``n_versions`` column counts the distinct
    ``loaded_at`` values of the match.
    """
    cols = [c for c in columns if c not in ("match_id", "loaded_at")]
    latest = F.max(F.struct("loaded_at", *cols)).alias("_v")
    if not with_version_count:
        return (matches.groupBy("match_id").agg(latest)
                .select("match_id", "_v.*"))
    # Collapse copies first (a key-only hash aggregate) so the count of
    # versions is a plain count; both steps combine map-side.
    per_version = matches.select("match_id", "loaded_at", *cols).dropDuplicates()
    return (per_version.groupBy("match_id")
            .agg(F.max(F.struct("loaded_at", *cols)).alias("_v"), F.count(F.lit(1)).alias("n_versions"))
            .select("match_id", "_v.*", "n_versions"))


def played(matches: DataFrame) -> DataFrame:
    """Matches with both scores recorded."""
    return matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def played_latest(matches: DataFrame, columns: Sequence[str] = CORE_MATCH_COLUMNS) -> DataFrame:
    """Current versions that were played."""
    cols = list(dict.fromkeys([*columns, "home_score", "away_score"]))
    return played(latest_versions(matches, cols))


def distinct_deliveries(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (match_id, loaded_at) delivery, collapsing exact repeats.

    Rows equal in (match_id, loaded_at) are copies, so a key-only distinct
    over the chosen columns is enough; it runs as a hash aggregate with no
    buffers, combined map-side.
    """
    cols = [c for c in columns if c not in ("match_id", "loaded_at")]
    return matches.select("match_id", "loaded_at", *cols).dropDuplicates()
