"""Where the tests find their tables: TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)
