"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from lotwise.plans import item_fields, prices, profiling, targets


@pytest.fixture
def plan_of(spark, tiny, capsys):
    def explain(job) -> str:
        result_df = job(spark, tiny)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, tiny, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's checkpoints and final result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain(job) -> str:
        job(spark, tiny).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            prices.price_outliers,
            "id:bigint,name:string,price:string,seller_item_sold:string",
        ),
    ],
)
def test_row_wise_jobs_prune_columns_and_avoid_shuffles_and_python_udfs(
    plan_of, job, columns
):
    plan = plan_of(job)
    assert f"ReadSchema: struct<{columns}>" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_pages_are_parsed_once_and_failed_fetch_filter_is_pushed_down(all_plans_of):
    plan = all_plans_of(item_fields.length_cap_report)
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1
    assert "PushedFilters: [IsNotNull(html)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        prices.price_by_country,
        profiling.nullity_correlation,
        targets.target_density,
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(plan_of, job):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_of(job))
