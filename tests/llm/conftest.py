import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false").config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpus-tests-")).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a ``documents`` table of ``(doc_id, text)`` rows."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"site{(i or 0) % 3}", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
