"""Corpus operators over small made-up documents, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.llm import (
    count_tokens,
    mix_sources,
    pack_sequences,
    quality_rules,
    shingle_join,
    target_resampling,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _kept string, part int"


def _sentence(rng, n):
    return " ".join(rng.choice(["red", "Blue", "été", "fast", "x1", "a,b", "stone", "river"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, a very long one, copies and near copies; the column names clash with helpers' names."""
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a b", "a  b\n\n c ", "\n x\r\n", "<|endoftext|> don't stop", "é" * 3000]
    texts += [_sentence(rng, rng.randrange(1, 90)) for _ in range(120)]
    long = _sentence(rng, 6000)
    texts += [long, long + " end"]
    for base in texts[20:26]:
        for _ in range(6):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[30]] * 40
    return [(i, t, rng.choice(["a", "b", None, "c"]), "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_comes_near_targets(docs, rows):
    got = {r.doc_id: r for r in mix_sources.mix_report(docs).collect()}
    taken, sizes = defaultdict(int), {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    for i, _, source, *_ in rows:
        assert got[i].size == sizes[i] and got[i].taken in (0, sizes[i], 2 * sizes[i])
        taken[source] += got[i].taken
    for i, _, source, *_ in rows:
        assert abs(taken[source] - got[i].target) <= max(sizes.values())
    assert sum({s: got[i].target for i, _, s, *_ in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mix_sources.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(sizes[r.doc_id] for r in mixed.select("doc_id").collect()) == sum(taken.values())


def test_mixed_rows_keep_their_own_columns(docs):
    own = ["_copy", "_source", "row", "position", "copies", "threshold"]
    more = docs.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in own))
    mixed = mix_sources.mix(more)
    assert mixed.columns == more.columns
    assert mixed.exceptAll(mix_sources.mix(docs).join(more.select("doc_id", *own).distinct(), "doc_id").select(more.columns)).count() == 0


def test_token_counts_match_the_library(docs, rows, vocabulary):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in count_tokens.count_tokens(docs, vocabulary("piece_bpe_32k.model"), 50).collect()}
    for i, text, *_ in rows:
        n = len(model.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 50)


def test_token_files_and_packing_hold_every_id(spark, docs, rows, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in rows}
    folder = os.path.join(tempfile.mkdtemp(prefix="run-ids-"), "files")
    token_files.write_token_files(docs, folder, path, block_ids=5000, partitions=3)
    start = 0
    for r in sorted(token_files.read_token_files(spark, folder).collect()):
        assert r.start == start and bytes(r.ids) == ids[r.doc_id].tobytes()
        start += len(ids[r.doc_id])
    assert start == sum(map(len, ids.values()))
    for i in (0, 3, 77, len(rows) - 1):
        one = token_files.read_token_files(spark, folder, doc_ids=[i]).collect()
        assert [(r.doc_id, r.start, bytes(r.ids)) for r in one] == [(i, sum(len(ids[j]) for j in range(i)), ids[i].tobytes())]
    token_files.write_token_files(docs.limit(0), folder + "-empty", path)
    assert token_files.token_file_digest(spark, folder + "-empty").count() == 0

    filled, seen = defaultdict(list), defaultdict(int)
    for r in pack_sequences.pack_documents(docs, path, capacity=512).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        filled[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(filled) <= 1.05 * start / 512 + 1


def test_training_sequences_decode_to_the_documents(docs, rows, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library, parts = Tokenizer.from_file(path), defaultdict(list)
    twice = docs.union(docs.where("doc_id = 30"))
    packed = pack_sequences.training_sequences(twice, path, capacity=512, shard_pieces=60).collect()
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == sum(r.lengths) <= 512
        for doc_id, part in zip(r.doc_ids, np.split(ids, np.cumsum(r.lengths)[:-1]), strict=True):
            parts[doc_id].append(part.tolist())
    assert len({r.sequence_id for r in packed}) == len(packed)
    for i, text, *_ in rows:
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(whole) % 512 or 512
        pieces = [whole[:first], *(whole[at : at + 512] for at in range(first, len(whole), 512))]
        assert sorted(parts[i]) == sorted(pieces * (2 if i == 30 else 1))
        assert library.decode(whole[:-1], skip_special_tokens=False) == (text or "")


def test_quality_measures_match_brute_force(docs, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    for r in quality_rules.quality_report(docs).collect():
        words, places = WORD.findall(texts[r.doc_id]), defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality_rules.keep_good(docs)
    verdicts = {r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == verdicts
    assert 0 < len(verdicts) < docs.count()


def test_rules_that_reject_most_per_cost_come_first(docs):
    rules = {
        "never": lambda q: q("n_repeat_words") < 0,
        "often": lambda q: q("n_words") < 60,
        "all": lambda q: q("n_words") >= 0,
    }
    assert quality_rules.order_rules(docs, rules)[-1] == "never"
    # Made up to fail on every text that reaches it: the rule before it rejects them all.
    fails = lambda q: F.raise_error(F.concat(F.lit("reached "), q("n_words").cast("string"))).cast("boolean")
    cascade = quality_rules._cascade([rules["all"], fails])
    assert docs.where(cascade).count() == 0


def test_rows_without_an_id(spark, vocabulary):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (None, None), (7, text), (3, text + " more"), (9, "else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.ShingleJoin().components(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.n_shingles) == [
        (0, 56, 3), (3, 57, 3), (7, 56, 3), (9, 1, 9)
    ]
    assert len(found) == 5 and shingle_join.keep_one_of_each(docs).count() == 4
    labels = spark.createDataFrame([(None, 1), (7, 1), (3, 1), (9, None)], "doc_id long, quality int")
    assert target_resampling.score(docs, target_resampling.fit(docs, labels)).count() == 5
    folder = os.path.join(tempfile.mkdtemp(prefix="run-ids-"), "files")
    token_files.write_token_files(docs, folder, vocabulary("byte_bpe_50k.json"), partitions=2)
    read = token_files.token_file_digest(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, None, 3, 7, 9]
    assert pack_sequences.pack_documents(docs, vocabulary("byte_bpe_50k.json")).count() == 5
    assert mix_sources.mix_report(docs.withColumn("source", F.lit("a"))).count() == 5


def test_repeated_passage_is_folded_whole():
    ids = np.tile(np.arange(1024), 40)
    symbols, ends, left, right, lengths = token_files.compress(ids, np.arange(1, 41) * 1024, 2000)
    assert len(symbols) == 40 and ends.tolist() == list(range(1, 41)) and lengths.max() == 1024
    assert np.array_equal(token_files.expand(symbols, left, right, 2000), ids)


def test_classifier_keeps_good_and_rejects_noise(spark):
    rng = random.Random(8)
    # Made up: clean sentences, and the same ones with signs behind every word.
    clean = [(i, _sentence(rng, 60)) for i in range(300)]
    noise = [(1000 + i, _sentence(rng, 60).replace(" ", "%%% ")) for i in range(60)]
    docs = spark.createDataFrame([*clean, *noise, (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    model = target_resampling.fit(docs, labels)
    kept = {r.doc_id for r in target_resampling.select(docs, model).collect()}
    assert {i for i, _ in clean} <= kept and not kept & {i for i, _ in noise}
    assert target_resampling.score(docs, target_resampling.fit(docs, labels.limit(0))).where("selected").count() == 361


@pytest.mark.parametrize("k", [0, 1, 100, 361, 500])
def test_stated_number_of_largest_draws(spark, docs, k):
    labels = docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id % 3 = 0")
    one_each = docs.dropDuplicates(["doc_id"])
    scored = target_resampling.score(one_each, target_resampling.fit(one_each, labels, k=k)).collect()
    best = sorted(scored, key=lambda r: -r.draw)[:k]
    assert {r.doc_id for r in scored if r.selected} == {r.doc_id for r in best}


def test_kth_largest_of_repeated_values(spark):
    values = [3.0] * 50 + [-1e9, 1e9, 3.0000000000000004, 2.5] + [float(i) / 7 for i in range(30)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 3, 4, 40, len(values)):
        assert target_resampling.kth_largest(table, k, ranges=4) == sorted(values)[-k]


def test_classifier_rejects_short_noise(spark):
    rng = random.Random(9)
    # Made up: clean sentences of all lengths, and short ones with signs behind every word.
    clean = [(i, _sentence(rng, 8 if i % 8 == 0 else 300)) for i in range(400)]
    noise = [(1000 + i, _sentence(rng, 8).replace(" ", "%%% ")) for i in range(60)]
    docs = spark.createDataFrame([*clean, *noise], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id for r in target_resampling.select(docs, target_resampling.fit(docs, labels)).collect()}
    assert len(kept & {i for i, _ in clean}) >= 396 and len(kept & {i for i, _ in noise}) <= 1


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_shingle_join_matches_all_pairs(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {i: x if g == y else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.ShingleJoin(size, percent).components(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_shingle_join_sums_up_groups_once(spark):
    postings = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (2, 11), (3, 30)], "token long, node long")
    nodes = [(10, 4, 10, 1), (11, 4, 10, 1), (20, 4, 20, 2), (30, 4, 30, 3)]
    grouped = spark.createDataFrame(nodes, "node long, size long, component long, group long")
    opened = shingle_join.ShingleJoin().open_groups(postings, grouped)
    assert opened._jdf.queryExecution().executedPlan().toString().count("partial_min(component") == 1
    assert [tuple(r) for r in opened.collect()] == [(10, 2)]


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    assert mix_sources.mix_report(none).count() == mix_sources.mix(none).count() == 0
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert target_resampling.select(none, target_resampling.fit(none, labels)).count() == 0
    assert quality_rules.quality_report(none).count() == 0
    assert shingle_join.keep_one_of_each(none).count() == 0
    assert pack_sequences.pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert pack_sequences.training_sequences(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert count_tokens.count_tokens(none, vocabulary("piece_bpe_32k.model")).count() == 0
