"""Layout of pages that would blow up, made up for the tests."""

from __future__ import annotations

from contrail.llm.html_text import visible_text


def test_one_long_cell_does_not_pad_all_rows():
    long = "x" * 20_000
    page = f"<table><tr><td>{long}<td>end" + "<tr><td>a<td>b" * 2_000 + "<tr><td>wide<td>c</table>"
    text = visible_text(page)
    assert text.split("\n")[0] == f"{long}  end" and text.split("\n")[1:] == ["a     b"] * 2_000 + ["wide  c"]
    assert len(text) < 2 * len(page)
