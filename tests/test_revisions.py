import os
import random

import pytest

from ratesignals.operators import observations as obs
from ratesignals.plans import revisions as job
from ratesignals.plans.observations import rate_records
from ratesignals.schema import SERIES_KEY, TIDY_COLUMNS


def plain_versions(accepted):
    """Current versions and revisions, record by record."""
    current, log = {}, []
    for row in sorted(accepted, key=lambda r: r.record_id):
        key, content = tuple(row[c] for c in SERIES_KEY), tuple(row[c] for c in TIDY_COLUMNS)
        before = current.get(key)
        if before and before[1] != content:
            log.append((*key, before[0], row.record_id))
        current[key] = (row.record_id, content, before[2] if before else row.record_id,
                        (before[3] if before else 0) + bool(before and before[1] != content))
    return sorted((i, *content, first, n) for i, content, first, n in current.values()), sorted(log)


def test_landed_records_equal_plain_version(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    accepted = obs.accepted_records(obs.checked_records(rate_records(spark, folder))).collect()
    assert sorted(map(tuple, job.apply_revisions(spark, folder).collect())) == plain_versions(accepted)[0]
