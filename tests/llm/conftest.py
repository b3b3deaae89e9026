import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The smallest documents table, whole."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).cache()
