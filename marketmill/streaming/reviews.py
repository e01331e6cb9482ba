"""Streaming job that ingests review files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmill.operators import review_files, staging
from marketmill.sources.tables import StoredTable, merge_concurrently
from marketmill.streaming.job import StreamJob


class ReviewUpsert(StreamJob):
    """Upserts the latest review of each order into ``reviews`` and appends rejected records to ``quarantine``.

    Incoming and stored reviews are deduplicated with the same rule as in staging, so a late or resent file
    never overwrites a more recently answered review.
    """

    @property
    def reviews(self) -> StoredTable:
        return self.table("reviews", "order_id", lookup_by="order_id")

    @property
    def quarantine(self) -> StoredTable:
        return self.table("quarantine")

    def start(
        self, files_df: DataFrame, staged_reviews_df: DataFrame
    ) -> StreamingQuery:
        """Start the query. ``staged_reviews_df`` seeds a new table and is ignored on restart."""
        if not self.reviews.exists():
            self.reviews.replace(staged_reviews_df, version=0)
        return self._start(
            review_files.with_rejection_reason(
                review_files.parse_review_records(files_df)
            )
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        incoming_df = staging.parse_reviews(batch_df.filter("reason IS NULL"))
        existing_df = self.reviews.read(
            before=version, keys_of=incoming_df.select("order_id").distinct()
        )
        merge_concurrently(
            {
                self.reviews: staging.get_latest_reviews(
                    incoming_df.unionByName(existing_df)
                ),
                self.quarantine: batch_df.filter("reason IS NOT NULL").drop("status"),
            },
            version,
        )
