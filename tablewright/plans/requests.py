"""Exactly-once processing of insert requests.

Each processed request is written to a log table in the same commit as the rows it inserts. Retries skip
requests that are already logged, so inserts are never duplicated or lost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.operators.joins import lookup_join
from tablewright.schema import Tables
from tablewright.sources.store import Snapshot

IS_INSERTED = "outcome = 'inserted'"


@dataclass(frozen=True)
class RequestLog:
    """A store's ``<subject>_log`` and ``<subject>_refused`` tables, keyed by the request's ``key`` column."""

    subject: str
    key: str

    @property
    def name(self) -> str:
        return f"{self.subject}_log"

    @property
    def refused(self) -> str:
        return f"{self.subject}_refused"

    def unseen(self, store: Snapshot, requests: DataFrame) -> DataFrame:
        """Return the requests that no previous run has processed."""
        if self.name not in store:
            return requests
        return lookup_join(
            requests, store[self.name].select(self.key), self.key, "left_anti"
        )

    def commit(self, store: Snapshot, outcomes: DataFrame, inserts: Tables) -> Snapshot:
        """Atomically commit the inserted rows and the ``outcome`` of every processed request."""
        return store.commit(
            append={
                **inserts,
                self.name: outcomes,
                self.refused: outcomes.filter(f"NOT {IS_INSERTED}"),
            }
        )
