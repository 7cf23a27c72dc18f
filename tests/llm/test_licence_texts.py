"""Licence texts as they stand in files: wrapped, in comments, or several in one place."""

from __future__ import annotations

import textwrap

import pytest

from tidewell.llm.licences import _CUE, NOTICES, Matcher


@pytest.fixture(scope="module")
def matcher():
    return Matcher(NOTICES)


def found(matcher, text):
    return [n["licence"] for n in matcher.notices(text)]


@pytest.mark.parametrize("sign", ["", "# ", " * ", "// "])
def test_wrapped_texts_are_found_whole(matcher, sign):
    for name, text in NOTICES:
        assert _CUE.search(text)
        wrapped = "int a;\n\n" + textwrap.indent(textwrap.fill(text, 60), sign) + "\n\nint main() { return a; }\n"
        (notice,) = matcher.notices(wrapped)
        assert (notice["licence"], notice["differences"]) == (name, [])


def test_every_confirmed_notice_is_returned(matcher):
    # Invented sentences about licences.
    assert found(matcher, "Parts of this work were licensed under the GNU General Public License, but it is now released "
                          "under the MIT License.") == ["MIT"]
    assert found(matcher, "The code is released under the MIT License and the texts are licensed under CC BY-SA 4.0.") == [
        "MIT", "CC-BY-SA-4.0"]
    assert found(matcher, "Released under the Foo License. A driving licence is needed.") == []


def test_long_texts_keep_every_notice(matcher):
    text = "Released under the MIT License. " * 600
    assert [n["start"] for n in matcher.notices(text)] == list(range(0, len(text), 32))
