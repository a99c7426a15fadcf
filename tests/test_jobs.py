"""Tests for the file and table jobs and their sources and sinks."""

import uuid
from pathlib import Path

import numpy as np
import pytest

from nearwise import retrieve_table
from nearwise.sources.catalog import temporary_database
from tests.support import limits, rows

SMALL_PARAMS = {"dim": 2, "nlist": 2, "nprobe": 2, "k": 2}
EXPECTED_RESULT = [
    ("1", "10", 0, 0.0),
    ("1", "11", 1, 4.0),
    ("2", "10", 0, 1.0),
    ("2", "11", 1, 1.0),
    ("4", "020", 1, 17.0),
    ("4", "22", 0, 1.0),
]


def write_files(path: Path, files: dict[str, str]) -> str:
    path.mkdir(exist_ok=True)
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


@pytest.fixture
def players(tmp_path):
    files = {
        "part-0": "1.0,0,0\n2,1,0\n",
        "part-1": "",
        "x-part-2.csv": "3,NaN,0\n\n4,9,4",
    }
    return write_files(
        tmp_path / "part-players", {**files, "other.csv": "8,0,0\n", "_SUCCESS": ""}
    )


@pytest.fixture
def clubs(tmp_path):
    return write_files(
        tmp_path / "clubs",
        {"part-0": "10,0,0\n11,2,0\n", "part-1": "020,8,0\n22,9,3\n"},
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "results")


@pytest.mark.parametrize("job", [retrieve_table])
@pytest.mark.parametrize(
    "option", ["nlist", "nprobe", "k", "dim", "mode", "on_invalid"]
)
def test_rejects_invalid_options_before_reading_input(spark, job, option):
    with pytest.raises(ValueError, match=option):
        job(spark, "absent", "absent", "absent", **{option: 0})


def test_temporary_database_is_dropped_on_exit(spark):
    with temporary_database(spark) as db_name:
        spark.range(1).write.saveAsTable(f"{db_name}.numbers")
    assert not spark.catalog.databaseExists(db_name)
