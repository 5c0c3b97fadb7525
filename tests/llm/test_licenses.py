"""Test the license scan against a brute-force comparison of every text segment with every template."""

import random
import re
import textwrap

import pytest

from sqlferry.llm.license_templates import LICENSE_GRANTS, default_templates
from sqlferry.llm.licenses import MAX_TEMPLATE_CHARS, scan_licenses
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def reference_matches(text, templates, threshold):
    matches = []
    nonword_line = r"\n(?:[^\w\n]|_)*\n"
    separators = (
        r"\n[ \t\r]*\n",
        r"\n",
        r"\n|[.!?] ",
        nonword_line,
        rf"{nonword_line}|(?<=[.!?])\n|(?<=[.!?]\r)\n|[.!?] ",
    )
    for segment in {
        text,
        *(segment for separator in separators for segment in re.split(separator, text)),
    }:
        grams = bigrams(segment)
        neg_score, name = min(
            (-2 * len(grams & template) / (len(grams) + len(template)), name)
            for name, template in templates
        )
        if -neg_score >= threshold:
            matches.append((neg_score, name, segment))
    return [(name, -neg_score, segment) for neg_score, name, segment in sorted(matches)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_does_not_drop_matches(threshold):
    rng = random.Random(0)
    notices = [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for _, text in default_templates()
    ]
    texts = [
        rng.choice(["\n", "\n\n", " "]).join(
            [random_prose(rng, 20), f"{notice}.", random_prose(rng, 20)]
        )
        for notice in notices
    ]
    rows = [*enumerate(texts), *edge_case_rows(20_000)]
    templates = [(name, bigrams(text)) for name, text in default_templates()]
    scanned = scan_licenses(
        make_documents(rows, "license_matches", "license"), threshold=threshold
    )
    expected = [
        (doc_id, reference_matches(text or "", templates, threshold), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(scanned.drop("text"), expected)


def test_distinguishes_similar_notices():
    notices = {
        "LICENSED UNDER  cc by-nc 4.0": {"CC-BY-NC-4.0"},
        "Licensed under CC BY 4.0.": {"CC-BY-4.0"},
        "This work is licensed under the GNU General Public License, version 2.": {
            "GPL-2.0"
        },
        "Copyright 2020 Nobody. All rights reserved.\nReleased under the MIT License.": {
            "Proprietary",
            "MIT",
        },
        "Title\n\n# "
        + LICENSE_GRANTS["MIT"].replace(", ", ",\n# ")
        + "\n\nimport os": {"MIT"},
        "Released under the Imaginary License.": set(),
    }
    scanned = scan_licenses(make_documents(list(enumerate(notices)))).collect()
    assert {
        row.text: {match.license for match in row.license_matches} for row in scanned
    } == notices


def test_line_wrapped_notices_in_longer_blocks_match_in_full():
    rng, cases = random.Random(1), []
    for name in ("MIT", "GPL-3.0"):
        # The text surrounding each notice is synthetic.
        before, notice, after = (
            random_prose(rng, 80),
            dict(default_templates())[name],
            random_prose(rng, 80),
        )
        blocks = [textwrap.wrap(f"{before} {notice[:-1]}. {after}", 78)]
        blocks.append(
            [
                line
                for part in (before, f"{notice[:-1]}.", after)
                for line in textwrap.wrap(part, 78)
            ]
        )
        blocks.append(
            [
                line
                for part in (before[:-1], notice, after)
                for line in [*textwrap.wrap(part, 76), ""]
            ]
        )
        for prefix in ("", "# ", "// ", " * ", "-- "):
            cases += [
                (name, eol.join(prefix + line for line in block))
                for block in blocks
                for eol in ("\n", "\r\n")
            ]
    for row in scan_licenses(
        make_documents([(i, text) for i, (_, text) in enumerate(cases)])
    ).collect():
        assert [match[:2] for match in row.license_matches[:1]] == [
            (cases[row.doc_id][0], 1.0)
        ]
        assert row.license_matches[0].excerpt in row.text


@pytest.mark.parametrize(
    "templates",
    [[], [("a", None), ("b", "one")], [("z", "one two"), ("y", "One, two")]],
)
def test_custom_templates(templates):
    (row,) = scan_licenses(make_documents([(1, "one two")]), templates).collect()
    assert row.license_matches == (
        [("y", 1.0, "one two")] if "y" in dict(templates) else []
    )


def test_rejects_templates_over_size_limit():
    with pytest.raises(ValueError, match="at most"):
        scan_licenses(make_documents([]), [("huge", "a" * (MAX_TEMPLATE_CHARS + 1))])


def test_empty_table():
    assert scan_licenses(make_documents([])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        scan_licenses(spark.range(2).selectExpr("CAST(id AS string) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
