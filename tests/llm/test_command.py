from starloom.llm.__main__ import main
from tests.compare import assert_rows
from tests.llm.documents import documents


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, [(1, "Same"), (2, "same")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_duplicates", str(tmp_path), f"{tmp_path}/groups"])
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert_rows(groups.select("doc_id", "kept"), [(1, False), (2, True)])
