"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from overpaint.operators import metrics
from overpaint.queries import catalog, metrics_sql
from overpaint.queries.metrics import approx_detection_auc
from tests import brute_force
from tests.support import collect_rows, run_sql, read_rows


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir", "empty_dir"])
def test_approx_catalog_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list, {(True, None): read_rows(data_dir, "artworks")})
    for work in groups[True, None]:
        groups[False, work["filename"] and work["filename"].split("/")[0]].append(work)
    rows = collect_rows(catalog.approx_catalog_profile(spark, data_dir))
    expected_counts = {key: len(works) for key, works in groups.items()}
    assert {
        (row["is_total"], row["style"]): row["row_count"] for row in rows
    } == expected_counts

    for row in rows:
        works = groups[row["is_total"], row["style"]]
        for estimate, column in (("artists", "artist"), ("hashes", "phash")):
            distinct_count = len({work[column] for work in works} - {None})
            assert abs(row[estimate] - distinct_count) <= 0.03 * distinct_count
        for dimension in ("width", "height"):
            values = np.array(
                [work[dimension] for work in works if work[dimension] is not None]
            )
            for percentile in (1, 50, 99):
                estimate = row[f"{dimension}_p{percentile:02d}"]
                assert estimate in values if len(values) else estimate is None
                if len(values):
                    assert (values < estimate).sum() <= (
                        percentile / 100 + 0.005
                    ) * len(values) + 1
                    assert (values <= estimate).sum() >= (
                        percentile / 100 - 0.005
                    ) * len(values) - 1


def test_approx_detection_auc_is_within_error_bounds(spark, any_dir):
    exact = {
        tuple(row.values())[:5]: row["auc"]
        for row in run_sql(metrics_sql.DETECTION_METRICS, any_dir)
    }
    estimates = {
        tuple(row.values())[:5]: row["auc"]
        for row in collect_rows(approx_detection_auc(spark, any_dir))
    }
    assert estimates == {
        key: None if auc is None else pytest.approx(auc, abs=0.003)
        for key, auc in exact.items()
    }


@pytest.mark.parametrize(
    "logit",
    [
        "noise + hidden_target",
        "5 + (noise + hidden_target) / 1e5",
        "if(id % 3 = 0, 0, rint(noise + hidden_target) * 1000)",
    ],
    ids=["spread out", "crowded", "mostly tied"],
)
def test_auc_is_accurate_on_large_inputs_across_logit_distributions(spark, logit):
    examples_df = spark.range(60_000).selectExpr(
        "id", "'run' as run", "int(id % 7 = 0) as hidden_target", "randn(1) as noise"
    )
    scored_df = examples_df.selectExpr(
        "run", "hidden_target", f"float({logit}) as hidden_logit"
    )
    arrow_table = scored_df.toArrow()
    expected = brute_force.auc(
        arrow_table["hidden_logit"].to_numpy(), arrow_table["hidden_target"].to_numpy()
    )
    assert metrics.detection_metrics(scored_df, ["run"]).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert metrics.approximate_auc(scored_df, ["run"]).first().auc == pytest.approx(
        expected, abs=0.003
    )
