"""The command line runs a whole cleaning in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import REPO


def test_clean_command_publishes_a_bundle(data_dir, scratch):
    out = os.path.join(scratch, "out")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "formsift", "--master", "local[2]",
         "--checkpoint-dir", os.path.join(scratch, "ck"), "clean",
         "--root", os.path.join(data_dir, "sf0.001"), "--out", out],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "published" in done.stdout
    assert os.path.isdir(os.path.join(out, "_published"))
