import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return f"{data_root()}/{scale}"


@pytest.fixture(scope="session")
def spark():
    from tripline.session import build_session

    scratch = tempfile.mkdtemp(prefix="tripline-tests-")
    session = build_session(
        "local[4]",
        app_name="tripline-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tripline-case-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    return v


def rows_close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        x, y = _norm(x), _norm(y)
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                return False
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) and not math.isnan(v) else str(v))
        for v in row
    )


def assert_same_rows(actual, expected, ordered=False):
    """Compares two lists of tuples as multisets (or in order), floats with tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = [(x, y) for x, y in zip(actual, expected) if not rows_close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
