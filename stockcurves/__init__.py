"""Compute service scores for self-service fridges with Spark."""

from stockcurves.errors import DataFaultError, MissingColumnsError
from stockcurves.jobs.scoring import JobSettings, run_job, run_scoring
from stockcurves.operators.scoring import weekly_scores
from stockcurves.session import build_session
from stockcurves.sources.tables import read_inputs

__all__ = [
    "DataFaultError",
    "JobSettings",
    "MissingColumnsError",
    "build_session",
    "read_inputs",
    "run_job",
    "run_scoring",
    "weekly_scores",
]
