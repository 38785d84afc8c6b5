"""Tests for the template compiler. All conversations are synthetic."""

from __future__ import annotations

from itertools import count, islice

import pytest

from reelfold.llm import template_compiler
from reelfold.llm.template_compiler import Template
from reelfold.llm.template_syntax import Node, TemplateError

MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Hello"},
]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ""),
        ("a {# note #}b", "a b"),
        ("a \n{{- 'b' -}}\n c", "abc"),
        ("{{ '}}' + \"\\n'\" }}", "}}\n'"),
        ("{{ '<' + messages[0]['content'] | trim + '>' }}", "<Be brief.>"),
        (
            "{{ messages[-1].role | upper }}{{ messages[7].role }}{{ missing }}",
            "ASSISTANT",
        ),
        (
            "{{ 1 + 7 % 4 }}{{ (1 + 7) % 4 }}{{ 1 ~ 2 }}{{ messages | length - 1 }}",
            "40122",
        ),
        ("{{ 'a' if not 1 == 2 and 2 >= 2 or false else 'b' }}{{ 'c' if none }}", "a"),
        (
            "{{ 'x' not in ['a', 'b'] }} {{ tools is not defined }} {{ tools | default('-') }}",
            "True True -",
        ),
        ("{{ ['a', 1] | join('+') | replace('+', '--') | tojson }}", '"a--1"'),
        (
            "{% for m in messages[1:] %}{{ loop.index }}{{ m.content }}{{ ',' if not loop.last }}{% endfor %}",
            "1Hi,2Hello",
        ),
        (
            "{% for m in messages %}{{ loop.previtem.role[0] }}{{ loop.nextitem.role[0] }};{% endfor %}",
            "u;sa;u;",
        ),
        (
            "{% for m in messages %}{% if loop.first %}A{% elif loop.index0 == 1 %}B{% else %}C{% endif %}{% endfor %}",
            "ABC",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}{{ x }}",
            "2221",
        ),
        (
            "{% for a in 'xy' %}{% for b in [1, 2] %}{{ a }}{{ loop.index }}{% endfor %}{% endfor %}",
            "x1x2y1y2",
        ),
    ],
)
def test_rendering(source, expected):
    assert Template(source).render(iter(MESSAGES)) == expected


def test_constant_folding_produces_single_literal():
    source = "{{ bos }}{% if strict and 1 < 2 %}[{{ 'a' | upper ~ 1 }}]{% else %}{{ raise_exception(0) }}{% endif %}."
    tree = Template(source, {"bos": "<s>", "strict": True}).tree
    assert tree.children == (Node("output", children=(Node("constant", "<s>[A1]."),)),)


def test_constant_folding_skips_reassigned_variables():
    assert Template("{{ x }}{% set x = 2 %}{{ x }}", {"x": 1}).render([]) == "12"


def test_raise_exception_rejects_invalid_conversation():
    template = Template(
        "{% if messages[0].role != 'user' %}{{ raise_exception('user first') }}{% endif %}ok"
    )
    assert template.render(MESSAGES[1:]) == "ok"
    with pytest.raises(TemplateError, match="user first"):
        template.render(MESSAGES)


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('secrets') }}",
        "{{ __import__('os') }}",
        "{% if false %}{{ eval('1') }}{% endif %}",
        "{{ messages.pop() }}",
        "{{ 'a' * 9 }}",
        "{% include 'other' %}",
        "{% if x %}",
        "{% endfor %}",
        "{% for m in messages %}{% endif %}",
        "{{ 'a }}",
        "{{ [1, }}",
        "{{ }}",
    ],
)
def test_invalid_or_unsupported_syntax_fails_to_compile(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_sandbox_blocks_python_attributes_and_oversized_values(monkeypatch):
    assert (
        Template(
            "{{ ''.__class__ }}{{ messages.__class__.__mro__ }}{{ messages[0].items }}"
        ).render(MESSAGES)
        == ""
    )
    monkeypatch.setattr(template_compiler, "MAX_VALUE_LENGTH", 1000)
    with pytest.raises(TemplateError, match="longer"):
        Template("{% set x = 'ab' %}" + "{% set x = x + x %}" * 20).render([])


def test_single_top_level_loop_reads_messages_lazily():
    template = Template(
        "{% for m in messages %}{% generation %}{{ m.content }}!{% endgeneration %}{% endfor %}"
    )
    infinite_messages = ({"content": number} for number in count())
    assert list(islice(template.fragments(infinite_messages), 3)) == [
        ("0!", True),
        (None, False),
        ("1!", True),
    ]
    assert not Template(
        "{{ messages | length }}{% for m in messages %}{% endfor %}"
    ).streams
