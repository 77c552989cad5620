"""Publishing a score table: a new version is audited before readers see it, and old versions give up their space."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pixelfold.plans.reduction import audit_output
from pixelfold.sources import files, versioned

REPORT = "attempt int, n_rows bigint, total_nans bigint, zero_vector_rows bigint, published boolean, kept boolean"


@dataclass(frozen=True)
class Attempt:
    folder: str
    n_rows: int
    total_nans: int
    zero_vector_rows: int

    @property
    def sound(self) -> bool:
        return self.n_rows > 0 and self.total_nans == 0 and self.zero_vector_rows == 0


class Publisher:
    """Publishes versions of the table at ``root`` and keeps the newest ``keep`` of those it published.

    ``versioned.read_current`` reads the published table. A run that stops half-way leaves it as it was. Only
    versions that this object wrote are ever deleted, so the first run after another leaves that run's versions.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.root, self.keep = spark, root, keep
        self.attempts: list[Attempt] = []
        self.published: list[Attempt] = []

    def publish(self, scores: DataFrame) -> Attempt:
        """Writes and audits ``scores``; only a table with rows, no NaN and no row of zeros replaces the published one."""
        folder = versioned.write_draft(scores, self.root)
        attempt = Attempt(folder, *audit_output(self.spark, folder).select("n_rows", "total_nans", "zero_vector_rows").first())
        self.attempts.append(attempt)
        if not attempt.sound:
            versioned.discard(self.spark, folder)
            return attempt
        versioned.commit(self.spark, folder)
        self.published.append(attempt)
        for old in self.published[: -self.keep]:
            versioned.discard(self.spark, old.folder)
        self.published = self.published[-self.keep :]
        return attempt

    def undo(self) -> None:
        """Takes back the last publication, so that the one before is current again."""
        versioned.discard(self.spark, self.published.pop().folder)

    def report(self) -> DataFrame:
        """One row per attempt: its audit, whether it was published, and whether its data still exists."""
        rows = [(k, a.n_rows, a.total_nans, a.zero_vector_rows, a.sound, files.path_exists(self.spark, a.folder)) for k, a in enumerate(self.attempts, 1)]
        return self.spark.createDataFrame(rows, REPORT)
