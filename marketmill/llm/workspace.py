"""Checkpoint the intermediate tables of multi-step jobs to shared storage, so completed steps survive executor loss."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from marketmill.session import apply_session_defaults, session_options
from marketmill.sources.scratch import materialize, materialized

# A checkpointed step is never recomputed, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ExitStack):
    """Tables under ``spark.checkpoint.dir`` that last until the end of a ``with`` block."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` eagerly and read it back, truncating its lineage."""
        with session_options(
            apply_session_defaults(df.sparkSession), _SHUFFLE_CLEANUP_CONF
        ):
            return self.enter_context(materialized(df))


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :meth:`Workspace.store`, but keep it for the lifetime of the application."""
    with session_options(
        apply_session_defaults(df.sparkSession), _SHUFFLE_CLEANUP_CONF
    ):
        return materialize(df)
