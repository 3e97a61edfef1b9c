"""Tests for the corpus CLI. The page defined in this file is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from cellarflow.llm.cli import main
from tests.llm.support import write_corpus


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, pages=[(1, "http://a.example", "<nav>menu</nav><p>story")]
    )
    argv = ["page_texts", data_dir, f"{data_dir}/texts"]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    assert spark.read.parquet(argv[-1]).select("page_id", "text").collect() == [
        (1, "story")
    ]
