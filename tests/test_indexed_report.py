"""Test caching and column pruning in the report job as it loads the search index."""

import re

from moodwire import schemas, workspace
from moodwire.operators import stores
from moodwire.operators.scoring import Scorer
from moodwire.plans import rankings
from tests.builders import at, make_df, make_post
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_per_post_report_skips_caching_and_detailed_scoring(
    spark, odd_capture, monkeypatch
):
    monkeypatch.setattr(workspace, "cached", None)
    monkeypatch.setattr(Scorer, "in_detail", None)
    report_df = rankings.batch_report_indexed(spark, odd_capture)
    assert_matches_sql(report_df, rankings.BATCH_REPORT_INDEXED_SQL, odd_capture)


def test_line_column_breaks_ties_but_is_excluded_from_max_by_value(spark, capsys):
    versions = [("old", 0, "z"), ("wins", 1, "b"), ("loses", 1, "a")]
    rows = [
        (*make_post(1, text, batch_time=at(days=day)), line)
        for text, day, line in versions
    ]
    archived_df = make_df(
        spark, f"{schemas.POST}, batch_time timestamp, line string", rows
    )
    deduped_df = stores.deduplicate_archived_posts(archived_df)
    deduped_df.explain()
    value_structs = re.findall(r"max_by\(struct\(([^)]*)\)", capsys.readouterr().out)
    assert value_structs and not any("line" in columns for columns in value_structs)
    assert_rows_equal(
        deduped_df.select("text", "batch_time", "copies"), [("wins", at(days=1), 3)]
    )
