import re

import pytest

from equimeans.llm import license_rules, license_scan

ROWS = license_rules.table(license_rules.NAMES) + license_rules.table(license_rules.SENTENCES)


def spellings(pattern):
    """All texts that a pattern of the tables stands for, with one blank for each gap."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        for option in [*group[1].split("|"), *([""] if group[2] else [])]:
            yield from spellings(pattern[: group.start()] + option + pattern[group.end() :])
        return
    plain = pattern.replace("[- ]", " ").replace(".{1,80}?", "x").replace("[a-z*]+", "x").replace("\\.", ".")
    for letter in "sc" if "[sc]" in plain else "s":
        for gap in ("", " "):
            yield plain.replace("[sc]", letter).replace(" ?", gap)


def labels(text):
    return {label for _start, _end, label, _score in license_scan.detections(text.lower().encode())}


@pytest.mark.parametrize(("label", "keyword", "pattern"), ROWS)
def test_every_spelling_holds_the_keyword_and_is_found(label, keyword, pattern):
    for text in set(spellings(pattern)):
        assert f" {keyword}" in re.sub("[^0-9a-z]+", " ", f" {text}")
        assert label in labels(text), text


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("GPLv3", "gpl-3.0"),
        ("LGPL", "lgpl"),
        ("Apache 2.0", "apache-2.0"),
        ("BSD License", "bsd"),
        ("CC BY-SA 4.0", "cc-by-sa-4.0"),
        ("Creative  Commons\n * Attribution-ShareAlike 4.0", "cc-by-sa-4.0"),
        ("Mozilla Public License", "mpl"),
    ],
)
def test_short_and_unversioned_names_have_one_label(text, label):
    assert labels(f"This work: {text}.") == {label}


def test_the_expat_name_is_found():
    assert labels("Distributed under the Expat License.") == {"mit"}
