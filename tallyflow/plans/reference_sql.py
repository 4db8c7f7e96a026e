"""DuckDB SQL that states what some queries return, used to test them.

Each ``sql/<name>.sql`` file reads the landed tables as views under their own
names and computes one result.  They are test oracles only: the queries
themselves run on Spark.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files("tallyflow.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
