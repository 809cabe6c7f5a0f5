from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from beaconlake.functions import json_trees
from beaconlake.operators import rate_replay
from beaconlake.session import configure


def test_configure_enforces_required_settings_and_preserves_user_tuning(spark):
    session = spark.newSession()
    tuning_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set(tuning_key, "false")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get(tuning_key) == "false"


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps(
        [json_trees._process_envelope, rate_replay.pack, rate_replay.replay]
    )
    script = "import pickle, sys; sys.modules['beaconlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
