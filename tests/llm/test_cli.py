import pytest

from tests.llm.corpus import read_sample_rows
from touchline.llm.cli import main


def run(*args):
    main([str(arg) for arg in args])


def test_commands_can_be_chained(spark, sample_export, tmp_path):
    benchmark_path = f"{sample_export}/benchmark.parquet"
    steps = [
        ("classify", "--labels", f"{sample_export}/labels.parquet"),
        ("dedup",),
        ("drop-outliers",),
        ("decontaminate", "--benchmark", benchmark_path, "--cut"),
        ("redact-pii",),
        ("redact-secrets",),
    ]
    input_path = f"{sample_export}/documents.parquet"
    for command, *options in steps:
        run(command, input_path, tmp_path / command, *options)
        input_df, output_df = (
            spark.read.parquet(str(path)) for path in (input_path, tmp_path / command)
        )
        assert (
            output_df.columns == input_df.columns
            and 0 < input_df.subtract(output_df).count() < input_df.count() / 3
        )
        input_path = tmp_path / command
    run("pack", input_path, tmp_path / "packed")
    run(
        "shard",
        tmp_path / "packed",
        tmp_path / "shards",
        "--shards",
        3,
        "--key",
        "sequence_id",
    )
    assert (
        spark.read.parquet(str(tmp_path / "shards")).where("start = 0").count()
        == output_df.count()
    )


def test_count_tokens_is_idempotent_per_batch(spark, sample_export, tmp_path, capsys):
    for _ in range(2):
        run(
            "count-tokens",
            tmp_path / "ledger",
            "first",
            "--upserts",
            f"{sample_export}/documents.parquet",
        )
        assert f"|{len(read_sample_rows(sample_export))} " in capsys.readouterr().out


def test_does_not_overwrite_existing_output(spark, tmp_path):
    with pytest.raises(FileExistsError):
        run("convert-arc", tmp_path, tmp_path)
