"""The download job: keeps a store of release archives up to date.

Archives and their manifest rows are only ever added.  A download that fails leaves the
old archive in place, and the next run tries again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesignals.operators import releases as rl
from ratesignals.session import materialize
from ratesignals.sources.runs import RunStore

#: Takes rows with ``url`` (and ``page_id``, ``source_page``) and adds ``content``, the bytes received or null.
Downloader = Callable[[DataFrame], DataFrame]

MANIFEST_DDL = ("manifest_id bigint, dataset string, source_page string, url string, release_date string, file_name string, archive_path string, "
                "downloaded_at_utc timestamp, etag string, last_modified string, content_length bigint, size_bytes bigint, sha256 string")
ARCHIVES_DDL = "dataset string, file_name string, sha256 string, content binary"


def refresh_archives(pages: DataFrame, probes: DataFrame, manifests: DataFrame, store: RunStore, download: Downloader) -> DataFrame:
    """Downloads every listed release that the store lacks or has an old copy of.

    ``manifests`` are the downloads before this store began; the store's own come on
    top.  Each run adds to four tables: ``archives`` (the bytes), ``manifest`` (one row
    per download with size and SHA-256), ``failed`` (releases without content) and
    ``unlisted`` (datasets that no page lists).  Returns the new manifest rows.
    """
    known = manifests.unionByName(store.read("manifest", MANIFEST_DDL), allowMissingColumns=True)
    datasets = rl.dataset_labels(known)
    found = materialize(rl.discover_releases(materialize(rl.extract_links(pages), "links"), datasets), "listed-releases")
    wanted = rl.wanted_downloads(rl.current_listings(found, pages), probes, known)
    received = materialize(download(wanted).withColumn("sha256", F.sha2("content", 256)).withColumn("size_bytes", F.octet_length("content").cast("long")), "downloads")

    run = store.start()
    arrived = received.where("content is not null")
    last_id, last_time = known.agg(F.coalesce(F.max("manifest_id"), F.lit(0)), F.max("downloaded_at_utc")).first()
    rows = arrived.select(
        # One row per dataset at most: few enough to number in one task.
        (F.row_number().over(Window.orderBy("dataset")) + last_id).cast("long").alias("manifest_id"),
        "dataset", "source_page", "url", "release_date", "file_name", F.lit(f"{store.path}/archives/{run}").alias("archive_path"),
        # Never before an earlier download, whatever the clocks say, or the old copy would count as the newest.
        F.greatest(F.current_timestamp(), F.lit(last_time).cast("timestamp")).alias("downloaded_at_utc"),
        "etag", "last_modified", "content_length", "size_bytes", "sha256")
    store.write(run, "archives", arrived.select("dataset", "file_name", "sha256", "content"))
    store.write(run, "failed", received.where("content is null").select("dataset", "url"))
    store.write(run, "unlisted", datasets.join(found.select("label").distinct(), "label", "left_anti").withColumnRenamed("label", "dataset"))
    store.write(run, "manifest", rows)
    store.publish(run)
    return store.read_run(run, "manifest", MANIFEST_DDL)
