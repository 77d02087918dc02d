"""Where jobs keep state: the checkpoint root taken from the session."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.applicationId = f"app-{master}"
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_the_setting_is_read_from_the_session():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert session.checkpoint_root(s) == "hdfs:///shared/ck"


def test_a_local_session_without_the_setting_gets_one_folder_for_the_application():
    s = _Session("local[4]")
    first = session.checkpoint_root(s)
    assert first == session.checkpoint_root(s)
    assert s.sparkContext.getCheckpointDir() == first


def test_a_cluster_session_without_the_setting_is_an_error():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("spark://host:7077"))


def test_rows_with_weights_reach_python_a_few_at_a_time(spark):
    # Made-up weights for the test: 40 rows of 800 kB each.
    rows = session.read_arrays_by_row(spark).range(0, 40, 1, 1).select(F.array_repeat(F.lit(1.5).cast("double"), 100_000).alias("weights"))
    sizes = rows.mapInPandas(lambda frames: (pd.DataFrame({"n": [len(frame)]}) for frame in frames), "n int").toPandas()["n"]
    assert sizes.sum() == 40 and sizes.max() <= 10
