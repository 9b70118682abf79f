"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from eventide.llm import line_dedup


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _slow(docs: dict[int, str], least: int) -> dict[int, str]:
    earlier: list[str] = []
    out = {}
    for i, text in sorted(docs.items()):
        kept = []
        for line in text.split("\n"):
            near = any(line == e or (min(len(line), len(e)) >= least and _one_edit(line, e)) for e in earlier)
            if not line.strip() or not near:
                kept.append(line)
            if line.strip():
                earlier.append(line)
        out[i] = "\n".join(kept)
    return out


def _edited(rng: random.Random, line: str) -> str:
    at = rng.randrange(len(line))
    return rng.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "#" + line[at + 1 :]])


def test_lines_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("ab c") for _ in range(rng.randint(1, 24))) + "x" for _ in range(25)] + ["y" * 14, "y" * 15, "y" * 16, ""]
    docs = {}
    for i in range(60):
        lines = [rng.choice(base) for _ in range(rng.randint(0, 6))]
        docs[i] = "\n".join(_edited(rng, x) if x and rng.random() < 0.6 else x for x in lines)
    table = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id bigint, text string, at int")
    got = line_dedup.drop_repeated_lines(table, least_chars=10).collect()
    assert {r.doc_id: r.text for r in got if r.n_dropped < r.n_lines} == {
        i: t for i, t in _slow(docs, 10).items() if i in {r.doc_id for r in got if r.n_dropped < r.n_lines}
    }
    assert all(r.text == "" for r in got if r.n_dropped == r.n_lines)
    assert sum(r.n_dropped for r in got) > 40


def test_short_lines_and_a_document_of_very_many_lines(spark):
    lines = [f"{i:05d}{i:05d}" for i in range(20_000)]
    rows = [(1, "12:30\nab"), (2, "12:31\nac\nab"), (3, "\n".join(lines)), (4, "\n".join([*lines[::2], "new one"]))]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[2].text == "ac" and got[3].n_dropped == 0
    assert got[4].text == "new one" and got[4].n_dropped == 10_000


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id bigint, text string"
    rows = [(None, "same line\n\nother"), (1, "same line\nnew"), (1, "same line\nnew"), (1, "new\nsame line"), (2, None)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    texts = sorted((r.doc_id or 0, r.text) for r in got)
    assert texts[0] == (0, "same line\n\nother") and texts[-1] == (2, "")
    assert sorted(t for i, t in texts if i == 1) in (["", "new", "new"], ["", "", "new"])
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
