"""Tables whose files are all replaced in one step.

A home folder holds one folder for each release and a small pointer file that
names the current one. A release is written in full before the pointer moves, so
readers see the old or the new files, never a mix, and a failed write leaves the
old ones in place.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from turnstile import paths as P

POINTER = "_CURRENT"


@dataclass(frozen=True)
class Release:
    """A complete set of files, the release before it and the batch it includes last."""

    version: str
    before: str | None = None
    batch: int | None = None


def new_version() -> str:
    return f"version={uuid.uuid4().hex[:12]}"


def current_release(spark: SparkSession, home: str) -> Release | None:
    text = P.read_text(spark, P.join(home, POINTER))
    return Release(**json.loads(text)) if text else None


def publish(spark: SparkSession, home: str, release: Release) -> None:
    P.write_text(spark, P.join(home, POINTER), json.dumps(asdict(release)))


class Releases:
    """Publishes one release after another and clears those nobody needs any more.

    The release before the current one stays for readers that have just opened it
    and for a repeated batch. Only releases that this object published are removed.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home, self.made = spark, home, []

    def publish(self, release: Release) -> None:
        publish(self.spark, self.home, release)
        needed = {release.version, release.before}
        for version in [v for v in self.made if v not in needed]:
            P.delete(self.spark, P.join(self.home, version))
            self.made.remove(version)
        self.made.append(release.version)
