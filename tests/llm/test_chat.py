"""All chat turns in these tests are synthetic."""

import random
from itertools import product

import pytest

from piptide.errors import SettingError
from piptide.llm.chat import ChatTemplate, format_chats
from piptide.llm.turn_automaton import END_STATE, START_STATE, TurnAutomaton, TurnRules
from tests.builders import collect_sorted
from tests.llm.corpora import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
RULES = TurnRules()
BRIEF = ChatTemplate("<{role}>", ";", "+")


def brute_force_min_edit_cost(roles, last=None, num_inserted=0):
    """Return the minimum edit cost by exhaustive search, inserting at most two consecutive empty turns."""
    costs = [0] if not roles and last == "assistant" else []
    if num_inserted < 2:
        costs += [
            4 + brute_force_min_edit_cost(roles, role, num_inserted + 1)
            for role in RULES.followers[last]
        ]
    for role in [*RULES.followers[last], *filter(None, [last])] if roles else []:
        relabel_cost = 0 if role == roles[0] else 5 if roles[0] else 1
        costs.append(
            relabel_cost
            + 3 * (role == last)
            + brute_force_min_edit_cost(roles[1:], role)
        )
    return min(costs, default=999)


def test_repair_cost_matches_brute_force_minimum():
    automaton = TurnAutomaton(RULES)
    for roles in (
        roles
        for length in (1, 2, 3)
        for roles in product(RULES.followers, repeat=length)
    ):
        assert automaton.cheapest_states(
            [automaton.step(role) for role in roles], START_STATE, END_STATE
        )[0] == brute_force_min_edit_cost(roles)


def test_renders_merges_relabels_and_insertions(tables):
    chats = {
        1: ["system", "user", "assistant"],
        2: ["user", "user", "assistant"],
        3: ["user", "user", "user", "assistant"],
        4: ["assistant", "user"],
        5: [" Human ", None, "narrator", "GPT"],
    }
    rows = [
        (conv_id, turn, role, "abcd"[turn])
        for conv_id, roles in chats.items()
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_chats(
        with_conflicting_columns(tables.frame(TURNS_SCHEMA, rows[::-1])), template=BRIEF
    )
    assert collect_sorted(
        formatted_df, "conv_id", "cost", "merges", "relabels", "insertions", "text"
    ) == [
        (1, 0, 0, 0, 0, "<system>a;<user>b;<assistant>c;"),
        (2, 3, 1, 0, 0, "<user>a+b;<assistant>c;"),
        (3, 5, 0, 1, 0, "<user>a;<assistant>b;<user>c;<assistant>d;"),
        (4, 8, 0, 0, 2, "<user>;<assistant>a;<user>b;<assistant>;"),
        (5, 2, 0, 2, 0, "<user>a;<assistant>b;<user>c;<assistant>d;"),
    ]


def test_handles_nulls_duplicates_ties_and_long_texts(tables):
    long_text = "🙂" + generate_text(1, 200_000)
    rows = [
        (1, None, "system", None),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [(1, 1, "user", "next"), (1, 1, "assistant", "reply")]
    [chat] = format_chats(tables.frame(TURNS_SCHEMA, rows)).collect()
    assert [
        (message.role, chat.text[message.start : message.end], message.inserted)
        for message in chat.messages
    ] == [
        ("system", "", False),
        ("user", long_text, False),
        ("assistant", "reply", False),
        ("user", "next", False),
        ("assistant", "", True),
    ]
    assert chat.turns == 4 and chat.text.startswith(
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\n🙂"
    )


def test_split_conversations_reassemble_into_valid_min_cost_chats(tables, as_if_huge):
    rng = random.Random(0)
    automaton = TurnAutomaton(RULES)
    chats = {
        conv_id: rng.choices(list(RULES.followers), k=length)
        for conv_id, length in enumerate([70, 17, 4, 5])
    }
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, roles in chats.items()
        for turn, role in enumerate(roles)
    ]
    formatted_rows = (
        format_chats(
            tables.frame(TURNS_SCHEMA, rows + rows[:9]), template=BRIEF, part_turns=4
        )
        .orderBy("part")
        .collect()
    )
    for conv_id, roles in chats.items():
        parts = [row for row in formatted_rows if row.conv_id == conv_id]
        min_cost, _ = automaton.cheapest_states(
            [automaton.step(role) for role in roles], START_STATE, END_STATE
        )
        assert (
            sum(part.cost for part in parts) == min_cost
            and max(part.turns for part in parts) == 4
        )
        repaired_roles, texts = zip(
            *(
                message[1:].split(">")
                for message in "".join(row.text for row in parts).split(";")[:-1]
            )
        )
        assert (
            all(
                role in RULES.followers[prev_role]
                for prev_role, role in zip([None, *repaired_roles], repaired_roles)
            )
            and repaired_roles[-1] == "assistant"
        )
        assert "".join(texts).replace("+", "") == "".join(
            f"[{turn}]" for turn in range(len(roles))
        )


def test_rejects_rules_with_unreachable_end_state():
    with pytest.raises(SettingError):
        TurnAutomaton(TurnRules(followers={None: ["user"], "user": ["user"]}))
