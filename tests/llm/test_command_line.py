from tickframe.llm.__main__ import main
from tickframe.llm.queries import read_table


def test_runs_query_by_name_and_writes_output(spark, sample, tmp_path):
    main(["formatted_chats", "--corpus", sample, "--output", str(tmp_path / "chats")])
    conversations = (
        read_table(spark, sample, "conversations").select("conv_id").distinct()
    )
    assert spark.read.parquet(str(tmp_path / "chats")).count() == conversations.count()
