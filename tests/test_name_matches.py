"""Names linked despite typing errors, against the distance of all pairs."""

from __future__ import annotations

import random

from decklens.operators import names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def simple(name: str) -> str:
    return " ".join(name.lower().split())


def nearest(typed: str, authors: set[str]) -> tuple:
    near = [(distance(simple(typed), simple(a)), a != typed, a) for a in authors]
    best = min((n for n in near if n[0] <= min(2, len(simple(typed)) / 4)), default=(None, None, None))
    return best[2], best[0]


def misspelled(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        i = rng.randint(0, len(name))
        name = name[:i] + rng.choice(["", "a", "é", " ", "X"]) + name[i + rng.randint(0, 1):]
    return name


def test_names_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(names, "GROUP_ROWS", 5)
    rng = random.Random(3)
    authors = {event: {"".join(rng.choices("abé A", k=rng.randint(1, 14))) for _ in range(60)} | {"Ann  Lee", "ann lee", "Zoë", "", " "} for event in "12"}
    typed = {event: {misspelled(rng, name) for name in sorted(known)} | {"ann Lee", "Ann  Lee", ""} for event, known in authors.items()} | {"3": {"nobody there"}}
    found = names.match_names(
        spark.createDataFrame([(e, n) for e, known in typed.items() for n in known] * 2 + [("1", None)], "tournament_number string, typed_name string"),
        spark.createDataFrame([(e, n) for e, known in authors.items() for n in known] * 2 + [("1", None)], "tournament_number string, player_name string")).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {(e, n): nearest(n, authors.get(e, set())) for e, known in typed.items() for n in known}
    assert len(found) == sum(map(len, typed.values())) and len({r[3] for r in found}) == 4


def test_author_parts_are_made_without_a_shuffle(spark, capsys):
    parts = names.author_parts(spark.createDataFrame([("1", "Anna Anna", "anna anna"), ("1", "aaaaaaaaa", "aaaaaaaaa")], "tournament_number string, author string, known string"))
    parts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert parts.count() == parts.distinct().count() > 0
