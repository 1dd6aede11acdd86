"""Tests that a suffix index saved and reopened between batches matches brute-force results."""

import pytest

from gradehouse.llm.repeats import remove_indexed_repeats
from gradehouse.llm.suffix_store import open_index, save_index
from gradehouse.operators.staging import temporary_staging
from tests.llm.corpora import documents, generate_text
from tests.llm.test_repeats import assert_matches_brute_force

QUOTED_TEXT = generate_text(50, 200)
ROWS = [
    (1, QUOTED_TEXT),
    (2, None),
    (3, f"{generate_text(51, 60)} {QUOTED_TEXT[100:400]}|{generate_text(52, 60)}"),
]


def add_and_save(spark, index_dir, rows):
    """Add rows to the index in an isolated run that persists only the index directory."""
    with temporary_staging():
        index = open_index(spark, str(index_dir), buckets=2)
        index.add(documents(spark, rows))
        save_index(spark, index, str(index_dir))


def test_incremental_runs_match_earlier_batches_and_write_only_new_levels(
    spark, tmp_path
):
    index_dir = tmp_path / "the crawl's index"
    for row in ROWS:
        add_and_save(spark, index_dir, [row])
    index = open_index(spark, str(index_dir), buckets=2)
    assert [level.batches for level in index.levels] == [2, 1]
    assert (
        len(list(index_dir.glob("level-*")))
        == len(list(index_dir.glob("matches-*")))
        == 3
    )
    older_df, newer_df = (level.entries for level in index.levels)
    plan = (
        older_df.hint("merge")
        .join(newer_df, "suffix")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()
    assert_matches_brute_force(
        remove_indexed_repeats(documents(spark, ROWS), index), ROWS, 200
    )


def test_ignores_interrupted_save_and_rejects_stale_save_or_config_mismatch(
    spark, tmp_path
):
    def fail_write(*_):
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr("gradehouse.files.Files.create_text", fail_write)
        add_and_save(spark, tmp_path, ROWS)
    stale_index = open_index(spark, str(tmp_path), buckets=2)
    assert stale_index.batches == 0
    add_and_save(spark, tmp_path, ROWS)
    with pytest.raises(ValueError, match="already holds"):
        save_index(spark, stale_index, str(tmp_path))
    with pytest.raises(ValueError, match="built with"):
        open_index(spark, str(tmp_path), buckets=3)
