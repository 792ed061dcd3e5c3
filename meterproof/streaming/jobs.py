"""Jobs that bring a streaming table up to date with the input tables and return it.

Each job processes its feed in several micro-batches. When rerun with the same ``out_dir``, it
resumes from its checkpoint and processes only new files. To run a stream continuously instead, see
``StreamingTable.follow``.
"""

from pyspark.sql import DataFrame, SparkSession

from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.workspace import Workspace
from meterproof.streaming.nominations import (
    BurnSpells,
    FlowIntake,
    LatePostings,
    StreamingSnapshot,
)
from meterproof.streaming.queue import ReviewQueue
from meterproof.streaming.scores import StreamingAlignment, StreamingVerdicts


def stream_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Update the monthly snapshot as nominations arrive."""
    return StreamingSnapshot(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_flow_intake(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate nominations, quarantining rows without a gas day or a known meter."""
    return FlowIntake(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_plant_verdicts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Update each plant's score and verdict as nominations arrive, however late."""
    return StreamingVerdicts(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_aligned_months(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Align nominations and revised reports by plant and month, regardless of arrival order."""
    return StreamingAlignment(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Stream the verdict logs to update each analyst's queue of plants not rated ``good``."""
    return ReviewQueue(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_late_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Monitor, by pipe and week, the late nominations that make a stored snapshot stale."""
    return LatePostings(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()


def stream_burn_spells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Track when each plant is running, as spells of consecutive days with deliveries."""
    return BurnSpells(
        AuditData(spark, data_dir, settings), Workspace(spark, out_dir)
    ).backfill()
