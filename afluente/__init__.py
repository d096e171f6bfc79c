"""Consolidate open-data files into unified tables with Spark."""

from afluente.operators.unify import unified_table, unified_tables, union_relaxed
from afluente.plans.compact import compact_outputs
from afluente.plans.extract import OperatorStore, extract_by_operator
from afluente.plans.ingest import Ingest, ingest, sources_from_urls
from afluente.plans.load import Load, ingest_and_merge, load_unified
from afluente.plans.merge import (
    Merge,
    NothingRead,
    merge_lines,
    merge_manifest_table,
    merge_manifests,
)
from afluente.plans.refresh import Refresh
from afluente.session import build_session
from afluente.sinks.outputs import GroupOutputs
from afluente.sources.files import list_files
from afluente.sources.live import Live
from afluente.sources.remote import Snapshot
from afluente.sources.tabular import scan_named, scan_rows

__all__ = [
    "GroupOutputs",
    "Ingest",
    "Live",
    "Load",
    "Merge",
    "NothingRead",
    "OperatorStore",
    "Refresh",
    "Snapshot",
    "build_session",
    "compact_outputs",
    "extract_by_operator",
    "ingest",
    "ingest_and_merge",
    "list_files",
    "load_unified",
    "merge_lines",
    "merge_manifest_table",
    "merge_manifests",
    "scan_named",
    "scan_rows",
    "sources_from_urls",
    "unified_table",
    "unified_tables",
    "union_relaxed",
]
