"""Manifest, SentencePiece and resampling operators against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlens.llm import importance, manifest, pieces


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """Top of the tree over ``nodes``, and for each node its siblings' digests from the bottom up."""
    beside, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for a in runs:
            run = nodes[a : a + 8]
            for i in range(len(run)):
                for m in members[a + i]:
                    beside[m] += "".join(run[:i] + run[i + 1 :])
        members = [sum(members[a : a + 8], []) for a in runs]
        nodes = [sha(*nodes[a : a + 8]) for a in runs]
    return nodes[0], beside


def test_manifest_of_parts_of_all_sizes(spark):
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "c": 64, "d": 65, "é": 1, "z": 2, "zz": 1, "zzz": 1}
    rows = [(part, (None if i == 0 else i // 2 if i < 4 else i), sha(f"{part}{i}"), "x") for part, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])  # a repeated record is a leaf of its own
    sealed = manifest.manifest(spark.createDataFrame(rows, "part string, key long, digest string, first string"))
    assert sealed.columns == ["part", "key", "first", "digest", "subroot", "root", "path"]
    got = sealed.withColumns({"proof": manifest.siblings(F.col("path")), "folded": manifest.folded(F.col("digest"), F.col("path"))}).collect()
    parts = defaultdict(list)
    for part, key, digest, _ in rows:
        parts[part].append((key is not None, key or 0, digest))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([d for *_, d in sorted(parts[p])]) for p in order}
    root, over = climb([trees[p][0] for p in order])
    expected = Counter(
        (p, digest, trees[p][0], root, own + above) for p, above in zip(order, over) for (*_, digest), own in zip(sorted(parts[p]), trees[p][1]))
    assert Counter((r["part"], r["digest"], r["subroot"], r["root"], r["proof"]) for r in got) == expected
    assert {r["folded"] for r in got} == {root} and len(got) == len(rows)
    assert manifest.manifest(spark.createDataFrame([], "part string, key long, digest string")).count() == 0


def test_a_changed_record_leads_to_another_root(spark):
    texts = spark.createDataFrame([(i, f"Text {i}") for i in range(20)], "key long, text string")
    sealed = manifest.manifest(texts.select(F.lit("p").alias("part"), "key", "text", manifest.record_digest(F.col("key"), F.col("text")).alias("digest")))
    changed = manifest.record_digest(F.col("key"), F.when(F.col("key") == 7, F.lower("text")).otherwise(F.col("text")))
    wrong = sealed.filter(manifest.folded(changed, F.col("path")) != F.col("root")).select("key").collect()
    assert [r["key"] for r in wrong] == [7]


def test_record_digests_keep_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("1:a", ""), ("", "1:a"), ("é", "-")], "x string, y string")
    got = [r[0] for r in rows.select(manifest.record_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [sha("1:a-"), sha("-1:a"), sha("3:1:a0:"), sha("0:3:1:a"), sha("2:é1:-")]


def compiled_map(replacements: dict[str, str]) -> bytes:
    """A character map as model files hold it; every trie node gets 256 units for its children."""
    units, texts = [0] * 512, b""
    blocks = {b"": 1}
    place = {b"": 0}
    keys = {k.encode(): v.encode() for k, v in replacements.items()}
    for prefix in sorted({k[:n] for k in keys for n in range(1, len(k) + 1)}, key=len):
        blocks[prefix], place[prefix] = len(units) // 256, 256 * blocks[prefix[:-1]] + prefix[-1]
        units += [0] * 256
    for prefix, block in blocks.items():
        units[place[prefix]] = (place[prefix] ^ 256 * block) << 10 | (prefix[-1] if prefix else 0) | (prefix in keys) << 8
        if prefix in keys:
            units[256 * block] = 1 << 31 | len(texts)
            texts += keys[prefix] + b"\0"
    trie = b"".join(u.to_bytes(4, "little") for u in units)
    return len(trie).to_bytes(4, "little") + trie + texts


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def with_map(model: bytes, map_: bytes) -> bytes:
    setting = b"\x12" + varint(len(map_)) + map_
    return model + b"\x1a" + varint(len(setting)) + setting


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))


@pytest.mark.parametrize("replacements", [None, {"é": "e", "é": "é", "e": "3", "ﬁ": "fi", "　": " ", "a b": "x  y", "​": "", "zzzz": "ab cd"}])
def test_pieces_and_spans_equal_the_library(model, replacements):
    serialized = with_map(model.serialized, compiled_map(replacements)) if replacements else model.serialized
    library, own = SentencePieceProcessor(model_proto=serialized), pieces.Encoder(serialized)
    rng = random.Random(4)
    signs = ["a", "b", " ", " ", "é", "é", "e", "ﬁ", "　", "a b", "​", "zzz", "▁", "𝔘", "\x00", "\n", "<0x41>", "</s>", "the", "ü"]
    texts = ["", " ", "   ", "word " * 5000, "z" * 9000, *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(1500))]
    for text in texts:
        ids, ends = own.encode(text)
        expected = library.encode(text, return_type="proto").pieces
        source = text.encode()
        spans = [source[a:b].decode() for a, b in zip([0, *ends], ends)]
        assert (list(ids), spans) == ([p.id for p in expected], [p.surface for p in expected]), text


def test_encoding_and_decoding_columns(spark, model):
    texts = [None, "", "Hello  world", "abé 𝔘\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", "t", model.encoded(F.col("t")).alias("p"))
    got = rows.select("t", "p", model.decoded(F.col("p.ids")).alias("back")).orderBy("n").collect()
    assert [r["back"] for r in got] == ["", "", *texts[2:]]
    assert [r["p"]["ends"][-1:] for r in got] == [[], [], [12], [10]]


def test_models_of_other_kinds_are_refused(model):
    with pytest.raises(ValueError, match="byte-pair"):
        pieces.Encoder(model.serialized + b"\x12\x02\x18\x01")


def test_resampling_equals_a_plain_version(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "I'm", "42"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, "-!"), docs[3], (5, docs[5][1] + " more"), (None, docs[7][1]), (None, docs[7][1])]
    target = [" ".join(vocabulary[:20]), None, ""]
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    s, t = Counter(b for _, x in docs for b in features(x)), Counter(b for x in target for b in features(x))
    ratio = (s.total() + 10000) / (t.total() + 10000)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    assert ratio > 1
    expected = []
    for i, text in docs:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = (int(sha(f"7:{'' if i is None else i}")[:8], 16) + 0.5) / 2**32
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == Counter(expected)
    able = sorted((-score, i is None, i or 0) for i, n, _, score in expected if n >= 39)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [(-r["score"], r["doc_id"] is None, r["doc_id"] or 0) for r in drawn] == able[: len(able) // 4]
    assert [r["rank"] for r in drawn] == list(range(1, len(able) // 4 + 1))


@pytest.mark.parametrize("k", [1, 2, 499, 500, 999, 1000])
@pytest.mark.parametrize("error", [0.0, 0.2])
def test_brackets_hold_the_cutoff(spark, k, error):
    scores = [0] * 500 + list(range(500))
    rows = spark.createDataFrame([(s,) for s in scores], "score long")
    low, high, above = importance.score_bracket(rows, k, len(scores), error or 1e-9)
    edge = sorted(scores, reverse=True)[k - 1]
    assert low <= edge <= high and above == sum(s > high for s in scores) < k
