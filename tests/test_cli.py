import os
import tempfile

from cinetally.__main__ import main


def test_cli_writes_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cinetally-cli-"), "out")
    main(["review_counts", os.path.join(data_root, "sf0.001"), out, "--master", "local[4]",
          "--shuffle-partitions", "8"])
    assert spark.read.parquet(out).count() > 0
