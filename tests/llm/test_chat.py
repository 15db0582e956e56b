"""Tests for the template compiler and chat formatting. All chat turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, records, run_sql, collect_tuples
from tests.llm.rows import EDGE_CASE_TEXTS, with_conflicting_columns
from tillbook.errors import SettingsError
from tillbook.llm.chat import ChatFormat, audit_formatting, format_conversations
from tillbook.llm.plain_sql import CONVERSATION_DIGESTS_SQL
from tillbook.llm.template_compiler import Template
from tillbook.llm.template_syntax import Constant, Name, Output, TemplateError
from tillbook.operators.stacking import create_local_table

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "<",
    "|",
    "\\",
    "\\-",
    "\\n",
    "\n",
    "é",
]
adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)


def create_turns_df(spark, rows):
    return create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("{{ 1 + 7 % 4 - 2 ~ 'x' }}", "2x"),
        ("{{ xs[-1] ~ xs[9] ~ xs | length }} {{ ' A ' | trim | lower }}", "b2 a"),
        ("{{ not 'a' in xs or 'fallback' }} {{ xs and '}}' }}", "fallback }}"),
        (
            "{% for x in xs %}{{ loop.index ~ x }}{% if not loop.last %},{% endif %}{% endfor %}",
            "1a,2b",
        ),
        ("{% if xs[0] == 'b' %}1{% elif xs[0] == 'a' %}2{% else %}3{% endif %}", "2"),
        (
            "{% set y = 'out' %}{% for x in xs %}{% set y = x %}{{ y }}{% endfor %}{{ y }}",
            "about",
        ),
        ("a \n {{- 'b\\n' -}} \n c {# it's ignored #}d", "ab\nc d"),
        ("{{ xs.__class__ }}{{ xs[0].upper }}{{ none.anything }}", ""),
    ],
)
def test_renders_template(source, text):
    assert Template(source, ["xs"]).render(xs=["a", "b"]).text == text


@pytest.mark.parametrize(
    "source",
    [
        "{{ xs.append(1) }}",
        "{{ __import__ }}",
        "{{ xs | attr }}",
        "{{ '%999999999d' % 1 }}",
        "{{ xs + 1 }}",
        "{% include 'secrets' %}",
        "{% for x in xs %}",
        "{% endif %}",
        "{{ xs",
        "{{ xs %}",
        "{{ }}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        Template(source, ["xs"]).render(xs=[])


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ bos | upper }}{% if 1 + 1 == 2 or x %}-{% else %}{{ x }}{% endif %}:{{ x }}"
    )
    template = Template(source, ["x"], {"bos": "<s>"})
    assert template.tree == (Output(Constant("<S>-:")), Output(Name("x")))


@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    chat = ChatFormat(constants={"add_generation_prompt": True})
    rendered = chat.compile().render(
        messages=[{"role": role, "text": text} for role, text in turns]
    )
    assert list(chat.read_turns(rendered.text)) == turns
    assert rendered.text.endswith("<|im_start|>assistant\n")
    span_texts = [
        chat.unescape(rendered.text[start:end]) for start, end in rendered.spans
    ]
    assert span_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_unescapable_marker():
    with pytest.raises(SettingsError):
        ChatFormat(turn_end="#")


def test_renders_conversation_in_turn_order_with_mask_spans(spark):
    rows = [(1, 1, "assistant", "Hi é"), (1, 0, "user", None), (1, 2, "user", "Bye")]
    formatted_df = format_conversations(create_turns_df(spark, rows), turns_per_part=2)
    assert collect_tuples(formatted_df) == [
        (
            1,
            0,
            "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHi é<|im_end|>\n",
            [(50, 54)],
        ),
        (1, 1, "<|im_start|>user\nBye<|im_end|>\n", []),
    ]


def test_edge_case_and_long_conversations_round_trip(spark, tmp_path):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + ADVERSARIAL_FRAGMENTS)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "last"),
    ]
    rows += [(4, 7, "assistant", "the same again")] * 500
    rows += [(None, -3, "line\nbreak", "x")]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    create_turns_df(spark, rows).write.parquet(f"{tmp_path}/conversations.parquet")

    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows), "part", "long", "message"
    )
    audit_df = audit_formatting(turns_df, turns_per_part=50)

    assert_same_rows(records(audit_df), run_sql(tmp_path, CONVERSATION_DIGESTS_SQL))
    part_counts_df = (
        format_conversations(turns_df, turns_per_part=50).groupBy("conv_id").count()
    )
    assert collect_tuples(part_counts_df) == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 60),
        (4, 10),
    ]
    assert records(audit_formatting(create_turns_df(spark, []))) == []
