"""Aggregate a stream of trip corrections into cumulative adjustments per tract-month.

Each micro-batch is recorded in a ``CorrectionLedger``, and the ledger's new changes are merged into
the affected months. Superseded corrections are retracted, and both steps are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.joins import union_all
from curbcount.plans.batch.trips import TripRules
from curbcount.plans.corrections.ledger import CorrectionLedger, sum_columns
from curbcount.schemas import DEMAND_KEY
from curbcount.streaming.runtime import RunningJob, StreamOutput

_ADJUSTMENT_COLUMNS = [
    "trips_removed",
    "trips_added",
    "revenue_removed",
    "revenue_added",
]


def _compute_deltas(changes: DataFrame) -> DataFrame:
    removed_factor = "int(side = 'original')"
    added_factor = "(int(side = 'current') - int(side = 'superseded'))"
    return changes.selectExpr(
        *DEMAND_KEY,
        *(
            f"{removed_factor} * {measure} AS {measure}_removed"
            for measure in ("trips", "revenue")
        ),
        *(
            f"{added_factor} * {measure} AS {measure}_added"
            for measure in ("trips", "revenue")
        ),
    )


def _totals(df: DataFrame) -> DataFrame:
    totals = df.groupBy(DEMAND_KEY).agg(*sum_columns(_ADJUSTMENT_COLUMNS))
    return totals.filter("trips_removed + trips_added > 0").selectExpr(
        *DEMAND_KEY,
        "trips_removed",
        "trips_added",
        "trips_added - trips_removed AS trip_change",
        "revenue_removed",
        "if(trips_added > 0, revenue_added, 0) AS revenue_added",
    )


def track_adjustments(
    corrections: DataFrame,
    raw_trips: DataFrame,
    output: StreamOutput,
    rules: TripRules = TripRules(),
) -> RunningJob:
    """Maintain the trips and revenue removed and added by corrections, per tract-month.

    ``raw_trips`` is a static DataFrame, read only on the job's first run for an output folder.
    """
    ledger = CorrectionLedger(output.spark, output.folder, rules)
    table = output.table("demand_adjustments", F.col("month"))
    ledger.create(raw_trips)
    table.create_empty(_totals(_compute_deltas(ledger.changes_after(-1))).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.record(batch_df)
        last_applied_id = table.last_batch()
        last_logged_id = ledger.log.last_batch()
        if last_applied_id < last_logged_id:
            deltas = _compute_deltas(ledger.changes_after(last_applied_id))
            affected_months = table.partitions_of(deltas)
            totals = _totals(union_all([table.read(affected_months), deltas]))
            table.replace_partitions(totals, affected_months, last_logged_id)

    return RunningJob(
        [output.each_batch(corrections, table, process_batch)], table.read
    )
