"""The text operators against brute-force versions on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulwise.llm import (
    exact_dedup,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    simhash,
    token_shards,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, hash string, component string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts: near copies of two originals, exact copies, shared lines, empty and very long ones."""
    rng = random.Random(4)
    originals = [words(rng, 60), words(rng, 200)]
    rows: list[str | None] = [None, "", "  \n\t", "One", "one", "two words", "é ß 日本 don't <|endoftext|>",
                              "Plain <|startoftext|>text<|endoftext|> ends", "<|ENDOFTEXT|>"]
    for original in originals:
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5, 8):
            copy = list(original)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "edited" + str(rng.random())
            rows.append(" ".join(copy))
    line = "This invented line is repeated by many of the documents here."
    rows += [f"{' '.join(words(rng, 5))}\n  {line.upper() if k % 2 else line}\t\n{' '.join(words(rng, 9))}" for k in range(7)]
    rows.append(" ".join(words(rng, 30_000)))
    return list(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}", None, 1, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    own = (text or "").encode().lower().split()
    return {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, texts, size):
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_exact_duplicates_survive_hash_collisions(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    expected = {i: (max(own), len(own), i == max(own)) for own in groups.values() for i in own}
    for digest in (F.md5, lambda t: F.substring(F.md5(t), 1, 1)):
        found = exact_dedup.exact_duplicates(docs, "largest", digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    again = exact_dedup.distinct_documents(docs.unionByName(docs))
    assert again.columns == docs.columns and again.count() == len(groups)


def test_repeated_lines_stay_in_the_last_document(docs, texts):
    def key(line: str) -> str:
        return line.strip(line_dedup.BLANKS).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))

    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == expected
    assert sum(x[1] for x in expected.values()) == 6


def test_packed_pieces_rebuild_every_document(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).collect()
    own, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    for i, t in texts:
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(own[i], key=lambda p: p.start)])
        assert ids.tolist() == [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID]
    for window in windows.values():
        ends = [0]
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == ends[-1]
            ends.append(p.offset + p.length)
        assert ends[-1] <= 2048
    assert sum(sum(p.length for p in w) != w[0].context_size for w in windows.values()) <= docs.rdd.getNumPartitions()


def test_shards_hold_every_token_once_in_a_keyed_order(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = token_shards.token_shards(docs, file, length=64)
    rows = {r.slot: r.ids for r in token_shards.read_sequences(index, 64).collect()}
    assert sorted(rows) == list(range(len(rows)))
    plain = Tokenizer.from_file(file)
    expected = Counter(i for _, t in texts for i in plain.encode(t or "", add_special_tokens=False).ids)
    assert sum(r.length for r in index.collect()) == expected.total() + len(texts)
    expected[token_shards.END_ID] += len(texts)
    found = Counter(i for ids in rows.values() for i in ids)
    assert {k: v for k, v in found.items() if k != token_shards.PAD_ID} == {
        k: v for k, v in expected.items() if k != token_shards.PAD_ID}
    assert min(r.slot for r in token_shards.read_sequences(index, 64, first_slot=7).collect()) <= 7


@pytest.mark.parametrize("domain", [1, 2, 1000, 4097])
def test_permutation_covers_its_domain(domain):
    assert sorted(token_shards.permute(np.arange(domain), domain, 9).tolist()) == list(range(domain))


def test_archives_return_what_was_written(spark):
    large = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 80
    rows = [(1, "http://a", large), (2, "http://b\r\nX: y", large), (3, None, None), (4, "u", "small"), (5, "u", "small"),
            (6, "u", large + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 2) if i == 1 else ("response", None) for i in found}


def test_fingerprints_estimate_how_alike_texts_are(spark, docs, texts):
    found = {r.doc_id: r.text for r in simhash.with_fingerprints(docs.select("doc_id", "text"), ["text"]).collect()}
    assert found.keys() == {i for i, _ in texts} and [found[i] for i, t in texts if t is None] == [None]
    own = " ".join(words(random.Random(3), 400))
    other = own.split()
    rows = [(own, own.upper()), (own, " ".join(other[:200] + words(random.Random(5), 200))),
            (own, " ".join(words(random.Random(6), 400))), ("", " \n")]
    pairs = simhash.with_fingerprints(spark.createDataFrame(rows, "a string, b string").coalesce(1), ["a", "b"])
    same, half, none, empty = [r[0] for r in pairs.select(simhash.likeness("a", "b")).collect()]
    assert same == empty == 1 and abs(half - 0.5) < 0.25 and none < 0.35


def test_block_tables_find_all_fingerprints_in_the_radius(spark):
    rng = random.Random(2)
    base = rng.getrandbits(128)
    numbers = {base} | {base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in range(1, 7) for _ in range(9)}
    prints = spark.createDataFrame([(f"{n:032x}",) for n in numbers], "fingerprint string")
    found = {(r.fingerprint, r.near, r.distance) for r in simhash.within_radius(prints, prints, 3).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in numbers for b in numbers
                     if a != b and (a ^ b).bit_count() <= 3}


def test_swapped_groups_keep_neutral_mentions_clean(spark):
    """Invented sentences: one group is mostly named in insults, and must not be flagged for that."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if toxic or rng.random() < 0.05 else "neighbours"
        rows.append((i, f"{' '.join(words(rng, 6))} {group} {'worthless ' * toxic}{' '.join(words(rng, 6))}", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    probe = spark.createDataFrame([(1, "muslims met today"), (2, "a worthless person"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.predicted for r in toxicity.score_documents(probe, model).collect()}
    assert (scores[1], scores[2]) == (0, 1) and 3 in scores


def test_mixture_meets_targets_and_passes_shortages_on(spark):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 2 else "de", "src0" if i % 3 else "src1") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = sum(1 + i % 7 for i in range(3000))
    found = mixing.mix(docs, {("crawl",): 0.5, ("curated",): 0.5}, share=0.5, epochs=2).groupBy("domain").agg(
        F.sum("tokens")).collect()
    assert all(abs(r[1] - total / 4) <= 14 for r in found) and len(found) == 2
    short = dict(mixing.mix(docs, {("crawl",): 0.1, ("curated",): 0.9}, share=0.9, epochs=1).groupBy("domain").agg(
        F.sum("tokens")).collect())
    size = sum(1 + i % 7 for i in range(0, 3000, 3))
    assert short["curated"] == size and abs(short["crawl"] - (0.9 * total - size)) <= 14


@pytest.mark.parametrize(("crawl", "passes", "reached"), [(500, (1, 7 / 3), 0.3), (200, (12 / 7, 1), 0.3), (50, (4, 1), 4 / 23)])
def test_training_mixture_repeats_short_parts_and_drops_nothing(spark, crawl, passes, reached):
    rows = [(i, "word " * 10, "en", "src0" if i < crawl else f"src{1 + i % 2}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert set(found) == set(range(1000))
    of_crawl = sum(i < crawl for i in found)
    assert abs(of_crawl - passes[0] * crawl) <= 2 and abs(len(found) - of_crawl - passes[1] * (1000 - crawl)) <= 2
    assert abs(of_crawl / len(found) - reached) < 0.005


def test_mixture_keeps_unlisted_and_unknown_languages(spark):
    langs = ["en", "de", "fr", "es", "it", None]
    rows = [(i, "word " * 9, langs[i % 6], f"src{i // 6 % 4}") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing.mix(docs).filter("domain = 'curated'").groupBy("_row.lang").agg(F.sum("tokens")).collect()
    shares = {r[0]: r[1] / sum(x[1] for x in found) for r in found}
    assert shares.keys() == set(langs)
    assert abs(shares["it"] - 0.025) < 0.01 and abs(shares[None] - 0.025) < 0.01


def test_licences_match_within_documents(spark):
    mit = licences.TEMPLATES["MIT"]
    rows = [(1, "some text\nReleased under the MIT license\nmore"), (2, "The MIT spirit of release notes."), (3, None), (4, ""),
            (5, "code\n\n" + mit.replace(", ", ",\n") + "\n\ncode")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.unit) for r in found} == {(1, "MIT notice", "line"), (5, "MIT", "block")} | {
        (r.doc_id, r.licence, r.unit) for r in found if r.doc_id == 1 and r.unit == "block"}


BSD_3 = """Copyright (c) 2019, The Example Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_licence_texts_match_in_their_published_layout(spark):
    """The documents around the licence texts are invented."""
    clauses = BSD_3.split("\n\n")
    bsd_2 = "\n\n".join(clauses[:4] + clauses[5:])
    rows = [(1, BSD_3), (2, bsd_2), (3, f"Some notes\n\n\n{BSD_3}\n\nMore notes\n\n{bsd_2}\n"), (4, BSD_3.replace("\n\n", "\n")),
            (5, "A title\n\nReleased under the MIT License.\n\nThe end"), (6, "\n\n".join(clauses[:3]))]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.unit, r.place) for r in found) == [
        (1, "BSD-3-Clause", "block", 1), (2, "BSD-2-Clause", "block", 1), (3, "BSD-2-Clause", "block", 9),
        (3, "BSD-3-Clause", "block", 2), (4, "BSD-3-Clause", "block", 0), (5, "MIT notice", "line", 1 + 1)]


def test_empty_tables_give_empty_results(empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = empty.select("doc_id", F.lit(1).alias("toxic"))
    pages = empty.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    for result in (near_dedup.near_duplicates(empty), exact_dedup.exact_duplicates(empty), packing.pack(empty, file),
                   line_dedup.drop_repeated_lines(empty), simhash.with_fingerprints(empty, ["text"]), mixing.mix(empty),
                   token_shards.token_shards(empty, file), toxicity.scored_documents(empty, labels),
                   licences.licence_matches(empty), warc.archived_pages(pages)):
        assert result.count() == 0


def test_licences_of_one_family_get_their_own_names(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
    texts = [licences.TEMPLATES[n].replace("This program", "This invented tool") for n in names]
    texts.append(licences.TEMPLATES["GPL-3.0"].replace("version 3", "version 9"))
    found = licences.licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licence for r in found} == dict(enumerate(names))

    def pairs(text: str) -> set[tuple[str, str]]:
        own = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(own[:-1], own[1:]))

    for r in found:
        a, b = pairs(texts[r.doc_id]), pairs(licences.TEMPLATES[r.licence])
        assert r.dice == pytest.approx(2 * len(a & b) / (len(a) + len(b)))


def test_stages_keep_columns_of_any_name(spark):
    """Invented rows whose further columns have names that the operators use themselves."""
    rows = [(1, "same text", "en", "a", 9, "p", "q"), (2, "same text", "en", "a", 9, "r", "s"),
            (3, None, None, "empty", None, "t", "u"), (4, "other words here", "en", "a", 16, "v", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "text_sha256 string, _dropped string").withColumn("_sha", F.lit(1))
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4}
    kept = near_dedup.without_near_duplicates(kept)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4}
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {1, 3, 4}


def test_no_sequence_holds_a_document_and_its_copy(spark):
    """Invented texts, each of which comes three times in a row."""
    rng = random.Random(9)
    rows = [(k, " ".join(words(rng, rng.choice([5, 40, 300])))) for k in range(60) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    starts = Counter((p.sequence_id, p.doc_id, p.start) for p in pieces)
    assert max(starts.values()) == 1
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
