"""Source mixing against plain calculations, on documents made up for the tests."""

import re

import numpy as np
import pytest

from macrolens.llm import mixing

COLUMNS = "doc_id long, text string, source string, copies int, hash int"


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, 1) for row in rows], COLUMNS)


def plain_targets(sizes, weights, most):
    """Targets by the plain method: reshare what exceeds a limit until nothing does."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), set(names)
    while True:
        share = left / sum(weight[n] for n in free)
        over = {n for n in free if share * weight[n] > most * sizes[n]}
        if not over:
            return target | {n: share * weight[n] for n in free}
        target |= {n: float(most * sizes[n]) for n in over}
        left -= sum(target[n] for n in over)
        free -= over


def mixed(spark, rows, **options):
    sized = mixing.sized_documents(documents(spark, rows), seed=0)
    return mixing.with_copies(sized, mixing.mixing_rules(sized, **options), mixing.F.col("hash")).collect()


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_words_taken(spark, seed):
    random = np.random.default_rng(seed)
    names = [None, "b", "a", "B", "é", "z", "", "rare"]
    chance = np.array([1, 1, 40, 2, 1, 1, 3, 0.1])
    rows = [(k, " ".join(["w"] * int(random.integers(0, 30))), names[n]) for k, n in enumerate(random.choice(8, 3000, p=chance / chance.sum()))]
    got = mixed(spark, rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = plain_targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(rows)
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert {r.rule.source_size for r in mine} == {size}
        assert all(r.rule.target == pytest.approx(want[source]) for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - want[source]) <= 30
        assert max(r.copies for r in mine) <= 3


def test_words_are_those_between_ascii_white_space(spark):
    texts = [None, "", " \t\n\x0b\x0c\r ", "a\x1cb c", "日本　語 x", "x" * 100000, "a " * 50000]
    got = {r.doc_id: r.size for r in mixed(spark, [(k, t, "s") for k, t in enumerate(texts)])}
    assert got == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}


def test_a_larger_budget_contains_the_smaller_one(spark):
    rows = [(k, "w " * (k % 9 + 1), "ab"[k % 2]) for k in range(400)]
    few = {r.doc_id for r in mixed(spark, rows, weights=(1, 4)) if r.copies and r.source == "a"}
    more = {r.doc_id for r in mixed(spark, rows, weights=(3, 4)) if r.copies and r.source == "a"}
    assert few < more


def test_the_mix_repeats_whole_rows(spark):
    rows = [(k, "w " * 5, "ab"[k % 10 == 0]) for k in range(200)] + [(7, "w " * 5, "a")] * 3 + [(None, None, None)]
    mix = mixing.mix_documents(documents(spark, rows), weights=(1, 1))
    copies = {}
    for r in mix.collect():
        copies[r.source] = copies.get(r.source, 0) + 1
    assert mix.columns == ["doc_id", "text", "source", "copies", "hash"]
    assert copies["b"] == 60 and abs(copies["a"] - 143) <= 4


def test_nothing_to_mix(spark):
    assert mixed(spark, []) == []
    assert [r.copies for r in mixed(spark, [(1, None, "a"), (2, " ", None)])] == [0, 0]
