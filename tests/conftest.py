import os
import tempfile

import pytest

from cinetally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def make_tables(spark):
    """Write small line tables ``{table: {path: [line, ...]}}`` into a fresh folder."""

    def build(tables: dict, extra: dict | None = None) -> str:
        folder = tempfile.mkdtemp(prefix="cinetally-test-")
        for name, files in tables.items():
            rows = [(path, i + 1, line) for path, lines in files.items()
                    for i, line in enumerate(lines)]
            df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        for name, (rows, schema) in (extra or {}).items():
            spark.createDataFrame(rows, schema).write.parquet(
                os.path.join(folder, f"{name}.parquet"))
        return folder

    return build


def read_report(spark, path):
    """Lines of a written text report in file order."""
    import glob

    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines
