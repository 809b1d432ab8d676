"""Tables updated incrementally from the amendment feed by batch and streaming jobs.

Updates are idempotent: rows may arrive out of order, in any batching and more than once. Rows
that change nothing trigger no write, and a run interrupted between two table writes can be
recovered by rerunning it.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from pointmill.operators.amendments import (
    get_latest_amendments,
    get_changed_amendments,
    get_upserted_components,
)
from pointmill.operators.components import filter_inforce
from pointmill.operators.model_points import build_model_points, new_business
from pointmill.schemas import AMENDMENTS_SCHEMA, MODEL_POINTS_SCHEMA
from pointmill.sources.book import Book
from pointmill.sources.folders import Folder
from pointmill.sources.tables import PolicyTable
from pointmill.workspace import persisted


class AmendmentLedger:
    """Stores the rows received so far for each policy's highest-numbered amendment.

    Deletes are retained as tombstones, so a late-arriving older amendment cannot restore a policy.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = PolicyTable(folder, AMENDMENTS_SCHEMA)

    def record(
        self,
        amendments_df: DataFrame,
        on_change: Callable[[DataFrame], None] = lambda df: None,
    ) -> None:
        """Upsert amendments, calling `on_change` with the new ledger rows of changed policies.

        The ledger commits after the callback, so rows are marked as processed only once applied.
        """
        with ExitStack() as stack:
            if self.table.exists():
                amendments_df = stack.enter_context(persisted(amendments_df))
                existing_df = stack.enter_context(
                    self.table.patched_rows_of(amendments_df)
                )
                latest_df = get_changed_amendments(amendments_df, existing_df)
            else:
                latest_df = get_latest_amendments(amendments_df)
            if stack.enter_context(persisted(latest_df)).count():
                with self.table.patching(latest_df, latest_df) as stored_df:
                    on_change(stored_df)


class AmendedModelPoints:
    """A book's model points and their new-business subset, rebuilt incrementally by policy."""

    def __init__(self, book: Book, output: Folder) -> None:
        book.require_current()
        self.book = book
        self.folder = output / f"amended_points_{book.month}"
        self.ledger = AmendmentLedger(self.folder / "amendments")
        self.inforce = PolicyTable(self.folder / "inforce", MODEL_POINTS_SCHEMA)
        self.new_business = PolicyTable(
            self.folder / "new_business", MODEL_POINTS_SCHEMA
        )

    def start(self) -> None:
        """Write the unamended model points, unless already written by a run on the same basis."""
        self.folder.pin(self.book.settings.basis.label)
        if not self.inforce.base.exists():
            self.inforce.base.replace(self.book.model_points())
        if not self.new_business.base.exists():
            self.new_business.base.replace(new_business(self.inforce.base.read()))

    def apply(self, amendments_df: DataFrame) -> None:
        """Rebuild the model points of changed policies without reading any other model points."""
        self.ledger.record(amendments_df, on_change=self._rebuild)

    def _rebuild(self, latest_df: DataFrame) -> None:
        book = self.book
        inforce_df = filter_inforce(get_upserted_components(latest_df))
        points_df = build_model_points(
            inforce_df, book.lookups, book.year, book.settings.basis
        )
        stored_df = self.inforce.patch(latest_df, points_df)
        self.new_business.patch(latest_df, new_business(stored_df))
