"""Tables split by a column, of which single parts are replaced in one step.

Every write goes into a new folder, split by the column's values. A small pointer file
names, for each value, the write that holds it. It moves when a write is complete, so
readers see all replaced parts or none, and a failed write changes nothing. A reader
that asks for some parts opens only their folders.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile import paths as P
from turnstile.sources.releases import POINTER, new_version

WRITE = "version"


def every(value: str) -> bool:
    """Chooses all parts."""
    return True


class SplitTable:
    """The table under ``home``, with the columns of ``schema`` and the column ``by`` that splits it.

    Parts are chosen by their value's text, such as ``2026-04-01``. Replaced files stay
    for readers that have just opened them; only files that this object wrote are
    removed, two writes later.
    """

    def __init__(self, spark: SparkSession, home: str, schema: T.StructType, by: T.StructField):
        self.spark, self.home, self.by = spark, home, by
        self.schema = T.StructType([f for f in schema if f.name != by.name])
        self.made: set[tuple[str, str]] = set()

    def parts(self) -> dict[str, str]:
        """The write that holds each part."""
        stored = json.loads(P.read_text(self.spark, P.join(self.home, POINTER)) or "{}")
        if stored and stored["by"] != self.by.name:
            raise ValueError(f"{self.home} is split by {stored['by']}, not by {self.by.name}")
        return stored.get("parts", {})

    def folder(self, value: str, version: str) -> str:
        return P.join(self.home, version, f"{self.by.name}={value}")

    def read(self, chosen: Callable[[str], bool] = every) -> DataFrame:
        """The rows of the ``chosen`` parts."""
        whole = T.StructType([*self.schema, self.by, T.StructField(WRITE, T.StringType())])
        folders = [self.folder(*part) for part in sorted(self.parts().items()) if chosen(part[0])]
        if not folders:
            return self.spark.createDataFrame([], whole).drop(WRITE)
        return self.spark.read.schema(whole).option("basePath", self.home).parquet(*folders).drop(WRITE)

    def replace(self, rows: DataFrame, chosen: Callable[[str], bool] = every) -> list[str]:
        """Put ``rows`` in the place of the ``chosen`` parts; one without rows goes. Returns the parts written.

        Each task writes a file for every part that it has rows of.
        """
        before, version = self.parts(), new_version()
        path = P.join(self.home, version)
        rows.select(*self.schema.names, self.by.name).write.partitionBy(self.by.name).parquet(path)
        values = [name.split("=", 1)[1] for name in P.entries(self.spark, path) if name.startswith(f"{self.by.name}=")]
        if not all(map(chosen, values)):
            raise ValueError("these rows belong to parts that are not to be replaced")
        after = {v: w for v, w in before.items() if not chosen(v)} | dict.fromkeys(values, version)
        P.write_text(self.spark, P.join(self.home, POINTER), json.dumps({"by": self.by.name, "parts": after}))
        for part in self.made - before.items() - after.items():
            P.delete(self.spark, self.folder(*part))
        self.made = (self.made & (before.items() | after.items())) | {(v, version) for v in values}
        return sorted(values)

    def clear(self) -> list[str]:
        """Remove replaced parts at once, also from readers that have just opened them.

        Only those that this object wrote; returns the folders of all others.
        """
        current = set(self.parts().items())
        for part in self.made - current:
            P.delete(self.spark, self.folder(*part))
        self.made &= current
        writes = [name for name in P.entries(self.spark, self.home) if name.startswith(f"{WRITE}=")]
        held = [(name.split("=", 1)[1], w) for w in writes for name in P.entries(self.spark, P.join(self.home, w)) if name.startswith(f"{self.by.name}=")]
        return [self.folder(*part) for part in held if part not in current]
