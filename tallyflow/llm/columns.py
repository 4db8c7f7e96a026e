"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import new_job_dir, remove_folder, written

__all__ = ["Scratch", "let", "written"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class Scratch:
    """Intermediate tables of one run, which can be dropped once later ones replace them."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``written``, for a table that may be dropped."""
        path = new_job_dir(df.sparkSession, name)
        df.write.parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of ``tables`` that this object wrote; nothing may read them any more."""
        for table, path in [t for t in self._tables if any(t[0] is x for x in tables)]:
            remove_folder(table.sparkSession, path)
        self._tables = [t for t in self._tables if not any(t[0] is x for x in tables)]
