"""Building a candidate location list and writing it as a text file of names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridsite.operators.universe import candidate_list
from gridsite.session import ensure_checkpoint_dir
from gridsite.sources import sinks


def build_candidate_list(rows: DataFrame, out_dir: str, **params) -> DataFrame:
    """Draw the list, commit it under ``out_dir`` as ``locations`` (one name per line, in order) and return it."""
    ensure_checkpoint_dir(rows.sparkSession)
    names = candidate_list(rows, **params).checkpoint()
    sinks.commit_outputs(rows.sparkSession, out_dir, {"locations": sinks.write_text_lines(names, "location", "position")})
    return names
