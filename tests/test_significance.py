import numpy as np
import pytest

from piptide.operators.significance import rotation_test, with_q_values
from tests.builders import collect_sorted, day

DECISIONS_SCHEMA = (
    "run_id BIGINT, pair STRING, target_date DATE, predicted INT, fwd_return DOUBLE"
)


def test_rotation_test_matches_brute_force(tables):
    rng = np.random.default_rng(0)
    fwd_returns = rng.normal(0, 0.005, 499)
    cases = [
        (np.sign(fwd_returns), fwd_returns),
        (np.ones(499), fwd_returns),
        (np.zeros(5), fwd_returns[:5]),
        (-np.ones(1), fwd_returns[:1]),
    ]
    cases += [(np.resize([1, -1], 12), np.resize([0.1, -0.3, 0.2, 0], 12))]
    cases += [
        (rng.integers(-1, 2, length), fwd_returns[:length]) for length in (2, 3, 64, 97)
    ]
    rows = [
        (run_id, "A", day(2 * n), int(position) + 1, fwd_return)
        for run_id, case in enumerate(cases)
        for n, (position, fwd_return) in enumerate(zip(*case))
    ]
    actual = collect_sorted(rotation_test(tables.frame(DECISIONS_SCHEMA, rows[::-1])))
    for (_, _, outcome_count, total_profit, baseline_profit, p_value), (
        positions,
        returns,
    ) in zip(actual, cases, strict=True):
        profits = np.array(
            [positions @ np.roll(returns, -k) for k in range(len(returns))]
        )
        assert (outcome_count, p_value) == (
            len(profits),
            np.mean(profits >= profits[0] - 1e-12),
        )
        assert (total_profit, baseline_profit) == pytest.approx(
            (profits[0], profits.mean()), abs=1e-13
        )
    assert [row[-1] for row in actual[:5]] == [1 / 499, 1, 1, 1, 0.5]


@pytest.mark.parametrize("count", [0, 1, 600])
def test_q_values_match_benjamini_hochberg_across_buckets_and_ties(tables, count):
    p_values = np.minimum(np.random.default_rng(1).integers(1, 60, count) / 50, 1) ** 3
    p_values_df = tables.frame(
        "run_id BIGINT, pair STRING, p_value DOUBLE",
        [(n, "A", value) for n, value in enumerate(p_values)],
    )
    adjusted = np.array([value / np.mean(p_values <= value) for value in p_values])
    actual = collect_sorted(with_q_values(p_values_df))
    assert [row[-1] for row in actual] == pytest.approx(
        [adjusted[p_values >= value].min() for value in p_values], abs=1e-15
    )
