"""Tests for shuffle partitioning in the data quality report."""

import re

from emberline.analysis import feed_health
from tests.notation import frame, parse


def test_partitions_scale_with_row_count_and_duplicates_are_counted_once(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(feed_health, "ROWS_PER_TASK", 10, raising=False)
    num_pairs = 5 * spark.sparkContext.defaultParallelism
    rows = parse(
        " ".join(f"TNaN@{second}+6 P@{second}-1/null" for second in range(num_pairs))
    )
    report_df = feed_health.build_quality_report(frame(spark, rows + rows))
    assert set(report_df.collect()) == {
        (1, 2 * num_pairs, num_pairs, 0, 0, num_pairs, 0, num_pairs, 0),
        (None, 2 * num_pairs, num_pairs, 0, 0, 0, 0, 0, num_pairs),
    }
    report_df.explain()
    partition_counts = re.findall(
        r"partitioning\([^)]*seq#[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert set(partition_counts) == {str(2 * len(rows) // 10)}
