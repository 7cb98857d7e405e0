"""Orders enriched with current card attributes, regardless of which arrives first."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmart.incremental.maintained import UpsertTable, collect_partitions
from mintmart.operators.compare import diff_rows
from mintmart.operators.lookup import Dimension
from mintmart.sources.warehouse import PARTITION_COLUMN, Snapshot, Transaction

_ORDER_COLUMNS = ("event_id", "order_id", "sku", "order_total")
_CARD_COLUMNS = ("sport", "player_name", "team_name")


@dataclass(frozen=True)
class OrdersWithCards:
    """Joins the order fact to the card dimension, recomputing days affected by either source."""

    name: str
    orders: UpsertTable
    cards: str

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.orders.name, self.cards)

    def refresh(
        self, txn: Transaction, days: set[str], card_partitions: set[str]
    ) -> set[str]:
        """Recompute partitions affected by either source, or build the table if it is missing."""
        if self.name in txn:
            days = days | self._days_with_changed_cards(txn, card_partitions)
            if not days:
                return days
        else:
            days = txn.parts(self.orders.name)
        orders_df = txn.read(self.orders.name, days)
        orders_df = orders_df.select(
            *_ORDER_COLUMNS, self.orders.layout().alias(PARTITION_COLUMN)
        )
        enriched_df = Dimension(self._cards(txn), ["sku"]).enrich(
            orders_df, stored=True
        )
        txn.replace_parts(self.name, enriched_df.fillna({"has_card": False}), days)
        return days

    def _cards(
        self, snapshot: Snapshot, partitions: set[str] | None = None
    ) -> DataFrame:
        cards_df = snapshot.read(self.cards, partitions)
        return cards_df.select("sku", F.lit(True).alias("has_card"), *_CARD_COLUMNS)

    def _days_with_changed_cards(
        self, txn: Transaction, partitions: set[str]
    ) -> set[str]:
        """Find affected order days, scanning orders only if the joined card attributes changed."""
        if not partitions:
            return set()
        changed_df = diff_rows(
            self._cards(txn.before, partitions), self._cards(txn, partitions)
        )
        changed_skus = Dimension(changed_df.select("sku").distinct(), ["sku"])
        if changed_skus.rows.isEmpty():
            return set()
        orders_df = txn.read(self.orders.name).select(
            "sku", self.orders.layout().alias(PARTITION_COLUMN)
        )
        return collect_partitions(
            changed_skus.matching(orders_df, stored=True), F.col(PARTITION_COLUMN)
        )
