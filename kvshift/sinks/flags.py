"""Flagging a run: findings that a person must see before its result is used."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kvshift.session import new_run_dir
from kvshift.sinks.json_lines import write_if_nonempty

log = logging.getLogger(__name__)


def flag_run(findings: DataFrame, purpose: str, stop: bool = False) -> str | None:
    """Save the findings as JSON lines and warn of them; with ``stop``, raise instead of going on.

    Returns the folder of the findings, or None if there are none.
    """
    path = new_run_dir(findings.sparkSession, f"flagged-{purpose}")
    if not write_if_nonempty(findings, lambda rows: rows.write.json(path)):
        return None
    if stop:
        raise RuntimeError(f"{purpose} stopped the run, see {path}")
    log.warning("%s flagged the run, see %s", purpose, path)
    return path
