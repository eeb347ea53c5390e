"""Intermediate tables for operators whose shuffles are as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from simtally.sources.files import IntermediateTables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace(IntermediateTables):
    """Intermediate tables in the shared folder, with shuffle files deleted after each write.

    Shuffle files otherwise remain until garbage collection triggers their cleanup. The cleanup
    setting is enabled only for the duration of a write and does not affect query plans or results.
    """

    def store(self, df: DataFrame) -> DataFrame:
        conf = self.spark.conf
        if conf.get(_SHUFFLE_CLEANUP) == "true":
            return super().store(df)
        conf.set(_SHUFFLE_CLEANUP, True)
        try:
            return super().store(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP, False)
