"""Incremental ingest: add newly arrived lines to the record and quarantine tables.

Each micro-batch adds its accepted records and rejected lines to one table each. Where an
earlier copy of a stored line arrives later, the stored row is taken back and the new
one added, possibly in the other table. So both tables equal those of a full load
whatever the batch boundaries, stops and restarts; read them with ``sinks.standing_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weblens.operators import records as rec
from weblens.plans.ingest import STORED_EXTRA_COLUMNS, quarantined, typed_records
from weblens.streaming import sinks
from weblens.streaming.lines import ChosenLines


def start_incremental_ingest(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest into ``path``/records and ``path``/quarantine; returns the ``StreamingQuery``."""
    lines = ChosenLines(f"{path}/lines")

    def ingest(rows: DataFrame, batch_id: int) -> None:
        parsed = rec.parse_lines(lines.changes(rows, batch_id), keep=("value", "sign"))
        sinks.write_batch(typed_records(parsed, (*STORED_EXTRA_COLUMNS, "sign")), f"{path}/records", batch_id)
        sinks.write_batch(quarantined(parsed, ("sign",)), f"{path}/quarantine", batch_id)

    return sinks.start_batches(stream, ingest, checkpoint, trigger)
