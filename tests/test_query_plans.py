"""Check the physical plan properties that the library relies on to handle large and skewed data."""

import re

import pytest

from piptide.operators import news
from piptide.queries import features, prices
from piptide.queries import news as news_queries
from piptide.queries import sentiment as sentiment_queries
from piptide.sources.tables import read_input_table


@pytest.fixture
def plan_of(capsys):
    def explain_and_validate(df, python_steps: int = 0) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython|InPandas|InArrow", plan
        )
        assert plan.count("ArrowEvalPython") == python_steps
        return plan

    return explain_and_validate


def _shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_daily_limit_is_pushed_below_single_shuffle(spark, data_dir, plan_of):
    plan = plan_of(
        news.select_daily_news(read_input_table(spark, data_dir, "news_records"))
    )
    assert _shuffle_keys(plan) == ["file_date"] and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_feature_windows_share_one_shuffle_after_deduplication(
    spark, data_dir, plan_of
):
    assert _shuffle_keys(plan_of(features.feature_rows(spark, data_dir))) == [
        "pair",
        "pair, bar_date",
        "news_date",
        "article_id",
    ]


def test_unused_indicators_are_pruned(spark, data_dir, plan_of):
    assert "_in_block" not in plan_of(features.time_series_folds(spark, data_dir))
    assert "fast_average" not in plan_of(prices.relative_strength(spark, data_dir))


def test_substring_and_range_matches_are_equi_joins(spark, data_dir, plan_of):
    assert "HashJoin" in plan_of(
        sentiment_queries.sentiment_to_next_bar(spark, data_dir)
    )
    assert "HashJoin" in plan_of(
        news_queries.pair_news_selection(spark, data_dir), python_steps=1
    )
