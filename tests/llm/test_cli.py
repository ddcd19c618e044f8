"""Smoke tests for every corpus CLI command on a few synthetic rows."""

import pytest

from siftline.llm import cli, queries
from siftline.llm.corpus import get_tokenizer_path

SCHEMA = (
    "doc_id bigint, vec_id bigint, id bigint, text string, lang string, toxic int, "
    "embedding array<float>, terms map<int, int>"
)
ROWS = [
    (1, 1, 1, "under the MIT License", "en", 0, [1.0, 0.0], {1: 1}),
    (2, 2, 2, "under the MIT License", "en", 0, [2.0, 0.1], {1: 2}),
    (3, 3, 3, "the", "en", 0, [0.0, 1.0], {2: 1}),
]


@pytest.fixture
def run(spark, tmp_path, out, monkeypatch):
    input_path = str(tmp_path / "in")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(input_path)
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        job, *options = command.format(
            table=input_path, files=get_tokenizer_path("")
        ).split()
        return cli.main([job, input_path, out, *options])

    return run_command


@pytest.mark.parametrize(
    ("line", "shown", "expected"),
    [
        ("drop-toxic --labels {table}", "doc_id", [1, 2, 3]),
        ("drop-near-duplicates", "doc_id", [1, 3]),
        ("cut-repeats --window-words 2", "text", ["", "the", "under the MIT License"]),
        ("scan-licenses", "size(matches)", [0, 1, 1]),
        (
            "count-tokens --model {files}" + queries.SCORED_VOCABULARY,
            "n_tokens > 0",
            [True] * 3,
        ),
        ("encode --ranks {files}" + queries.BYTE_RANKS, "min(size(ids))", [1]),
        (
            "pack --documents 1 --tokenizer {files}" + queries.PACKING_TOKENIZER,
            "offset",
            [0] * 3,
        ),
        ("shard --weights 1e-9 1", "shard", [1, 1, 1]),
        ("group-embeddings", "component_id", [1, 1, 3]),
        ("search --queries {table} --top-k 1", "id", [2, 2, 3]),
    ],
)
def test_command_writes_expected_output(spark, run, out, line, shown, expected):
    assert run(line) == 0
    assert (
        sorted(row[0] for row in spark.read.parquet(out).selectExpr(shown).collect())
        == expected
    )


def test_does_not_overwrite_existing_output(run, capsys):
    assert [run("shard --weights 1"), run("shard --weights 1 1")] == [0, 1]
    assert "already exists" in capsys.readouterr().err
