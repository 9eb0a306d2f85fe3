"""Release-catalogue jobs over a folder of landed tables.

Each function takes a session and the folder holding ``release_pages``,
``fetch_manifests`` and ``release_probes`` and returns a lazy DataFrame,
except :func:`release_refresh_job`, which also writes its outputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ratesignals.operators import releases as rl
from ratesignals.session import fresh_dir
from ratesignals.sources import sinks
from ratesignals.sources.tables import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "release_pages")


def _manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_manifests")


def _probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "release_probes")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every completed link of every listing page, with absolute target and text."""
    return rl.extract_links(_pages(spark, folder))


def discover_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing page and dataset label: the release link and its date text."""
    return rl.discover_releases(extract_links(spark, folder),
                                rl.dataset_labels(_manifests(spark, folder)))


def undiscovered_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Page and label pairs with no release link."""
    labels = rl.dataset_labels(_manifests(spark, folder))
    return rl.unmatched_labels(_pages(spark, folder), labels, discover_releases(spark, folder))


def detect_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per remote check: whether the stored download is still current, and why."""
    return rl.detect_release_changes(_probes(spark, folder), _manifests(spark, folder))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance per downloaded archive, download headers winning over probes."""
    return rl.archive_manifest(_manifests(spark, folder), _probes(spark, folder))


@dataclass
class RefreshResult:
    plan: DataFrame
    unmatched: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def release_refresh_job(spark: SparkSession, folder: str, out_dir: str) -> RefreshResult:
    """Discover each dataset's release link, compare it with the stored copy,
    and write the refresh plan (``skip`` or ``download`` per release) and the
    page and label pairs that had no link."""
    pages, manifests, probes = (_pages(spark, folder), _manifests(spark, folder),
                                _probes(spark, folder))
    labels = rl.dataset_labels(manifests)
    base = out_dir.rstrip("/")
    paths = {"links": f"{base}/links", "plan": f"{base}/plan", "unmatched": f"{base}/unmatched"}
    # Pages are parsed once; discovery and the unmatched report read the result.
    sinks.write_parquet(rl.extract_links(pages), paths["links"])
    found = rl.discover_releases(spark.read.parquet(paths["links"]), labels)
    sinks.write_parquet(rl.refresh_plan(found, probes, manifests), paths["plan"])
    sinks.write_parquet(rl.unmatched_labels(pages, labels, found), paths["unmatched"])
    return RefreshResult(plan=spark.read.parquet(paths["plan"]),
                         unmatched=spark.read.parquet(paths["unmatched"]), paths=paths)


def release_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fetch decision job; returns the refresh plan."""
    return release_refresh_job(spark, folder, fresh_dir(spark, "refresh")).plan
