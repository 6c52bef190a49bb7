"""Workers import the library too, so its folder goes on their path before Spark starts."""

import os
from pathlib import Path

_ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH", "")]))
