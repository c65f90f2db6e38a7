"""Best-fit packing, spelling variants and the Merkle manifest against plain Python on small invented rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulwise.llm import best_fit, merkle, spelling
from haulwise.llm.byte_tokens import ByteBpe

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, text string, lang string, leaf string, sequence_id long, place long, word string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Invented texts with repeated rows, nulls, other scripts and one very long text."""
    rng = random.Random(8)
    rows: list[tuple[int | None, str | None, str | None]] = [
        (1, None, "en"), (2, "", "en"), (3, "it's  they'll\n\n9", None), (4, "日本 text <|endoftext|> x", "ja"),
        (5, "same row", "de"), (5, "same row", "de"), (None, "no id", "de"), (6, "word " * 9000, "en")]
    for k in range(10, 610):
        words = ["".join(rng.choices("abcé", k=rng.choice([4, 5, 6]))) for _ in range(rng.choice([1, 3, 60, 400]))]
        rows.append((k, " ".join(words), "en" if k % 7 else "fr"))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, "x", 1, 2, "y") for r in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_are_split_and_encoded_as_by_the_tokenizer(tokenizer):
    rng = random.Random(3)
    letters = "ab d's't're''ll\n\n  \t.!12 9²½éßŁſ\u0085\x1c_S'm've\r"
    samples = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)] + ["", "'", "a'l", "  "]
    whole = Tokenizer.from_file(tokenizer)
    for text, ids in zip(samples, ByteBpe(tokenizer).encode(samples), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def fewest(lengths: list[int], size: int) -> int:
    """The number of sequences that plain best fit, one document after the other, needs."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(gap, k) for k, gap in enumerate(gaps) if gap >= length]
        if fitting:
            gaps[min(fitting)[1]] -= length
        else:
            gaps.append(size - length)
    return len(gaps)


@pytest.mark.parametrize("size", [7, 64])
def test_sweep_needs_as_many_sequences_as_plain_best_fit(size):
    rng = random.Random(size)
    for _ in range(60):
        lengths = [min(size, int(rng.paretovariate(0.7))) for _ in range(rng.randint(1, 150))]
        runs = best_fit.sweep(dict(Counter(lengths)), size)
        bins = defaultdict(list)
        for length, number in Counter(lengths).items():
            for rank in range(number):
                run = max(r for r in runs if (r.length, r.rank) <= (length, rank))
                sequence, nth = divmod(rank - run.rank, run.each)
                bins[run.sequence + sequence].append((run.offset + nth * length, length))
        for pieces in bins.values():
            pieces.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
            assert pieces[0][0] == 0 and sum(pieces[-1]) <= size
        assert len(bins) == fewest(lengths, size)


def test_packed_documents_hold_every_token_once(docs, texts, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    rows = best_fit.packed_documents(docs, tokenizer, 256).collect()
    found = Counter((r.doc_id, r.start, bytes(r.ids)) for r in rows)
    expected: Counter = Counter()
    lengths = []
    for doc_id, text, _ in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        first = (len(ids) - 1) % 256 + 1
        for a, b in [(0, first), *[(a, a + 256) for a in range(first, len(ids), 256)]]:
            expected[doc_id, a, b"".join(i.to_bytes(4, "little") for i in ids[a:b])] += 1
            lengths.append(b - a)
    assert found == expected
    ends: dict[int, int] = defaultdict(int)
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len(ends) == fewest(lengths, 256)
    assert best_fit.packed_places(docs.limit(0), tokenizer).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_follow_their_most_used_neighbour(spark, docs, texts):
    n = Counter(w for _, text, _ in texts for w in spelled(text) if len(w) >= 5)
    n = Counter({w: c for w, c in n.items() if c >= 3})
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    found = spelling.variants(spelling.words(docs)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert any(form.values()) and len(found) == len(n)
    assert spelling.variants(docs.limit(0).select("word")).count() == 0


def spelled(text: str | None) -> list[str]:
    """Runs of the letters that words consist of."""
    return "".join(c if c in spelling.LETTERS else " " for c in (text or "").lower()).split()


def test_filters_of_bounded_size_change_no_pair(docs, monkeypatch):
    words = spelling.words(docs).groupBy("word").agg(F.count("*").alias("n")).limit(300).cache()
    wide = sorted(spelling.near_pairs(words).collect())
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 1)
    assert sorted(spelling.near_pairs(words).collect()) == wide and wide


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def test_every_witness_leads_to_the_root(docs, texts):
    def leaf(values: tuple) -> str:
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    def top(nodes: list[str]) -> str:
        while len(nodes) > 1:
            nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        return nodes[0]

    trees = defaultdict(list)
    for doc_id, text, lang in texts:
        trees[lang].append((doc_id is not None, doc_id or 0, leaf((doc_id, lang, text))))
    subroots = {lang: top([d for *_, d in sorted(rows)]) for lang, rows in trees.items()}
    root = top([subroots[lang] for lang in sorted(subroots, key=lambda k: (k is not None, k or ""))])
    rows = merkle.manifest(docs, FIELDS, carry={"tongue": F.col("lang")}).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("left"), F.col("right"))).collect()
    assert Counter((r.tongue, r.leaf) for r in rows) == Counter((k, d) for k, v in trees.items() for *_, d in v)
    assert all(r.root == r.folded == root and r.subroot == subroots[r.tongue] for r in rows)
    assert merkle.manifest(docs.limit(0), FIELDS).count() == 0


@pytest.mark.parametrize("rows", [57, 300])
def test_trees_higher_than_one_block(spark, rows):
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    whole = merkle.manifest(docs, ["doc_id"]).collect()
    assert sorted(merkle.manifest(docs, ["doc_id"], height=1).collect()) == sorted(whole)
