"""Tilth: ingest, clean, assess and publish farm sensor readings on Spark."""

from tilth.plans.assess import QualityReport, assess
from tilth.plans.ingest import ingest
from tilth.plans.maintain import compact, recalibrate
from tilth.plans.retention import expire, hourly_history, withdraw
from tilth.plans.run import RunResult, run_job
from tilth.plans.transform import clean, prepare, transform
from tilth.session import build_session
from tilth.settings import Calibration, JobSettings, Rules, ValidRange
from tilth.storage.location import Location
from tilth.storage.scratch import scratch_scope
from tilth.storage.store import Store

__all__ = [
    "Calibration",
    "JobSettings",
    "Location",
    "QualityReport",
    "Rules",
    "RunResult",
    "Store",
    "ValidRange",
    "assess",
    "build_session",
    "clean",
    "compact",
    "expire",
    "hourly_history",
    "ingest",
    "prepare",
    "recalibrate",
    "run_job",
    "scratch_scope",
    "transform",
    "withdraw",
]
