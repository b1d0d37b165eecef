"""The sampled event export and row sampling as named plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludometrics.operators import export, sampling
from ludometrics.plans.context import Marts
from ludometrics.session import scratch_path
from ludometrics.sources.batches import write_event_batches as write_batches

SAMPLE_PLAYERS = 50
MAX_EVENTS = 500
SAMPLE_SEED = 42


def _sample(m: Marts) -> DataFrame:
    return export.stratified_user_sample(export.known_players(m.gameplay, m.ads, m.purchases), SAMPLE_PLAYERS)


def _timeline(m: Marts) -> DataFrame:
    users = _sample(m)
    return export.event_timeline(m.gameplay, m.tables.ad_events, m.tables.iap_events, users, MAX_EVENTS)


def _payloads(m: Marts) -> DataFrame:
    """Payloads of the sampled timeline that have no delivery receipt yet."""
    return export.drop_delivered(export.analytics_events(_timeline(m)), m.tables.export_receipts)


def stratified_user_sample(spark: SparkSession, root: str) -> DataFrame:
    """Fifty players in hash order, payers over-represented."""
    return _sample(Marts(spark, root))


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Merged event history of the sampled players, capped at 500 events."""
    return _timeline(Marts(spark, root))


def analytics_events(spark: SparkSession, root: str) -> DataFrame:
    """The timeline shaped as analytics payloads."""
    return export.analytics_events(_timeline(Marts(spark, root)))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Payloads not yet delivered, one per insert id."""
    m = Marts(spark, root)
    return export.dedupe_events(export.analytics_events(_timeline(m)), m.tables.export_receipts)


def write_event_batches(spark: SparkSession, root: str, dest: str | None = None, batch_size: int = 100) -> DataFrame:
    """Payload files of at most 100 events, read back from the written folder."""
    events = export.analytics_events(_timeline(Marts(spark, root)))
    return write_batches(spark, events, dest or scratch_path(spark, "event-batches"), batch_size)


def export_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the export: payloads per event type, nothing written."""
    return export.type_counts(_payloads(Marts(spark, root)))


def event_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Sample, build the timeline, shape payloads, skip delivered ones, write the files."""
    payloads = _payloads(Marts(spark, root))
    return write_batches(spark, payloads, dest or scratch_path(spark, "event-export"), MAX_EVENTS)


def exact_sample(spark: SparkSession, root: str) -> DataFrame:
    """One percent of the ad log rows, seeded, exact in size."""
    return sampling.exact_sample(Marts(spark, root).tables.ad_events, SAMPLE_SEED, fraction=0.01)
