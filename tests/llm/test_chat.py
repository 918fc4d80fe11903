import dataclasses
import hashlib
import random

import pytest

from docklens.llm.chat import (
    DEFAULT_TEMPLATE,
    START,
    ChatTemplate,
    Role,
    audit_formatting,
    format_conversations,
    format_turns,
)
from docklens.session import ROWS_PER_TASK
from tests.llm.corpora import make_df, with_clashing_columns

# All conversation turns in this module are synthetic.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

TAGGED_TEMPLATE = ChatTemplate(
    {
        "user": Role("user", (START, "assistant")),
        "assistant": Role("model", ("user",), trained=True),
    },
    opening="<start>",
    separator="\n",
    ending="<end>",
    controls=("<start>", "<end>"),
    escape_character="~",
)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_expected_text_and_loss_mask():
    turns_df = make_df(
        [
            (1, 2, "assistant", r"a\b</turn>"),
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "### Hi"),
        ],
        TURN_SCHEMA,
    )
    row = format_conversations(with_clashing_columns(turns_df)).first()
    assert (
        row.formatted
        == "### System: Be brief.</turn>\n### User: \\1 Hi</turn>\n### Assistant: a\\0b\\2</turn>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"a\0b\2"]
    assert (row.first_violation, row.complete) == (None, True)

    row_with_ending_loss = format_conversations(
        turns_df, dataclasses.replace(DEFAULT_TEMPLATE, train_on_ending=True)
    ).first()
    assert [
        segment.part for segment in row_with_ending_loss.segments if segment.loss
    ] == ["content", "ending"]


def test_state_machine_flags_first_invalid_role_transition():
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "?": None,
    }
    cases = {
        "suatta": None,
        "uau": None,
        "a": 0,
        "uu": 1,
        "uas": 2,
        "sa": 1,
        "ut": 1,
        "uax": 2,
        "?u": 0,
    }
    rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    result = sorted(format_conversations(make_df(rows, TURN_SCHEMA)).collect())
    assert [row.first_violation for row in result] == list(cases.values())
    assert [row.complete for row in result] == [roles.endswith("a") for roles in cases]


@pytest.mark.parametrize(
    ("template", "rows_per_task"),
    [(DEFAULT_TEMPLATE, 10**6), (TAGGED_TEMPLATE, 10**6), (DEFAULT_TEMPLATE, 50)],
)
def test_adversarial_and_edge_case_turns_round_trip(
    configure, many_tasks, template, rows_per_task
):
    configure(ROWS_PER_TASK.key, str(rows_per_task))
    rng = random.Random(0)
    fragments = [
        "\\",
        "~",
        "0",
        "1",
        "2",
        "#",
        "### Assistant: ",
        "</turn>",
        "</turn",
        "<end>",
        "<start>",
        ">",
        "\n",
        "🚲",
        ": ",
    ]
    roles = ["user", "assistant", "assistant", None, "Assistant", "a: b</turn>\n"]
    rows = [
        (
            rng.choice([1, 1, None, *range(2, 6)]),
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "x" * 500_000,
            *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
        ]
    ]
    rows += [rows[5]] * 100

    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
    assert {
        row.conv_id: row[1:5]
        for row in audit_formatting(make_df(rows, TURN_SCHEMA), template).collect()
    } == expected


def test_long_conversation_is_validated_across_partitions_and_chunked(
    configure, many_tasks
):
    configure(ROWS_PER_TASK.key, "50")
    turns_df = make_df(
        [
            (1, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(1_000)
            if turn != 700
        ],
        TURN_SCHEMA,
    )
    chunks = sorted(format_conversations(turns_df, turns_per_row=400).collect())
    assert [(len(row.segments) // 3, row.first_violation) for row in chunks] == [
        (400, None),
        (400, 700),
        (199, None),
    ]


def test_plan_has_one_shuffle_and_no_python_udfs():
    plan = (
        audit_formatting(make_df([(1, 0, "user", "")], TURN_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_rejects_template_that_allows_delimiter_injection():
    with pytest.raises(ValueError, match="must each hold a control"):
        dataclasses.replace(DEFAULT_TEMPLATE, controls=("###",))


def test_empty_table():
    assert (
        format_turns(make_df([], TURN_SCHEMA)).collect()
        == audit_formatting(make_df([], TURN_SCHEMA)).collect()
        == []
    )
