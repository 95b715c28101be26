"""Deliveries: batches of rows defined by an arrival time range."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isobeat.storage.table import Table

DELIVERY_LOAD_PREFIX = "delivery-"


class ChangedDelivery(ValueError):
    """Raised when a delivery's row count has changed since it was loaded."""


@dataclass(frozen=True)
class Delivery:
    """A batch of rows received in ``[start, end)``; None leaves that side unbounded.

    A table loads each ``number`` only once, so a delivery must be complete when it is loaded.
    """

    number: int
    start: datetime | None = None
    end: datetime | None = None

    @property
    def load(self) -> str:
        """The load ID that tables record for this delivery."""
        return f"{DELIVERY_LOAD_PREFIX}{self.number}"

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``received_at`` is in this delivery's time range."""
        if self.start:
            df = df.filter(col("received_at") >= self.start)
        if self.end:
            df = df.filter(col("received_at") < self.end)
        return df


def split_deliveries(*cutoffs: datetime) -> Sequence[Delivery]:
    """Split the entire timeline at the cutoffs into contiguous deliveries, numbered from 1."""
    intervals = pairwise([None, *sorted(cutoffs), None])
    return tuple(
        Delivery(number, *interval)
        for number, interval in enumerate(intervals, start=1)
    )


def get_pending_deliveries(
    table: Table, raw_df: DataFrame, deliveries: Sequence[Delivery]
) -> Iterator[tuple[Delivery, dict[str, int]]]:
    """Yield each delivery not yet in the table, with its row count as the ``inputs`` to record.

    The table's latest delivery may have been loaded without an end time. Rows added to it since
    would not belong to any later delivery, so a changed row count raises ``ChangedDelivery``.
    """
    recorded_inputs = table.edition().inputs
    loaded = [delivery for delivery in deliveries if delivery.load in recorded_inputs]
    latest = max(loaded, key=lambda delivery: delivery.number, default=None)
    if (
        latest
        and (row_count := latest.of(raw_df).count()) != recorded_inputs[latest.load]
    ):
        raise ChangedDelivery(
            f"delivery {latest.number} was loaded with {recorded_inputs[latest.load]} rows and now has "
            f"{row_count}; end it before the new rows arrived, and load those as the next delivery"
        )
    for delivery in deliveries:
        if not table.has_load(delivery.load):
            yield delivery, {delivery.load: delivery.of(raw_df).count()}


DELIVERIES = split_deliveries(
    datetime(2016, 1, 1, tzinfo=UTC), datetime(2017, 1, 1, tzinfo=UTC)
)
