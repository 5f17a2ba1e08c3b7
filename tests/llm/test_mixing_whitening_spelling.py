"""Source mixing, whitening and spelling variants against brute force, on small made-up rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import source_mixing, spelling_variants, whitening

SPACES = r"[^\x20\x09-\x0D]+"


def reshared_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in above or free:
            target[s] = most * sizes[s] if above else level * weight[s]
            left -= target[s]
        free -= above or set(free)
    return target


@pytest.fixture(scope="module")
def mixed_documents(spark):
    """Sources of very different sizes, one of them null, one without words; a column named like a result."""
    rng = random.Random(5)
    rows = []
    for source, n in [("b", 900), ("a", 40), ("é", 60), (None, 50), ("", 30), ("c", 5)]:
        rows += [(len(rows) + i, " ".join("w" * rng.randint(1, 150)), source, "x") for i in range(n)]
    rows += [(9001, None, "z", "x"), (9002, "\t \n", "z", "x"), (9003, "word word " * 3000, "b", "x"), (None, "no id here", "b", "x"), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").repartition(5)


def test_sources_are_mixed_near_their_targets(mixed_documents):
    texts = mixed_documents.collect()
    words = lambda text: len(re.findall(SPACES, text or ""))
    sizes = Counter()
    for r in texts:
        sizes[r["source"]] += words(r["text"])
    targets = reshared_targets(sizes)
    plan = source_mixing.plan_mixture(mixed_documents).collect()
    assert sorted(((r["doc_id"], r["size"]) for r in plan), key=repr) == sorted(((r["doc_id"], words(r["text"])) for r in texts), key=repr)
    taken = Counter()
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    longest = {s: max(words(r["text"]) for r in texts if r["source"] == s) for s in sizes}
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] + 1
    again = source_mixing.plan_mixture(mixed_documents.repartition(2)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, plan), key=repr)


def test_the_mix_repeats_whole_documents(mixed_documents):
    unique = mixed_documents.where("doc_id > 0")
    plan = {r["doc_id"]: r["copies"] for r in source_mixing.plan_mixture(unique).collect()}
    mix = source_mixing.mix_sources(unique)
    assert mix.columns == unique.columns
    assert Counter(r["doc_id"] for r in mix.collect()) == Counter({k: n for k, n in plan.items() if n})


def test_mixing_nothing(spark, mixed_documents):
    assert source_mixing.report_mixture(mixed_documents.limit(0)).collect() == []
    wordless = source_mixing.report_mixture(mixed_documents.where("source = 'z'")).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in wordless] == [(0, 0.0, 0)] * 2


def whiten_by_eigenvectors(vectors):
    """(n, S, eigenvalues, eigenvectors) of the distinct vectors, in extended steps."""
    rows = np.unique(np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000, axis=0)
    centred = (len(rows) * rows - rows.sum(axis=0)) / len(rows)
    values, turned = np.linalg.eigh(centred.T @ centred / len(rows))
    return rows, values[::-1], turned[:, ::-1]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 20)) * np.linspace(0.2, 3, 20)
    base[:, 4] = base[:, 3] + rng.normal(size=400) * 0.02
    return [list(map(float, v)) for v in base] + [list(map(float, base[0]))] * 5


def test_whitening_equals_eigenvectors_of_the_covariance(spark, vectors):
    odd = [(900, None), (901, [1.0] * 19 + [None]), (902, [float("nan")] * 20), (903, [float("-inf")] + [0.0] * 19), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").withColumn("n", F.lit("x"))
    got = whitening.whiten_embeddings(table.repartition(4)).collect()
    single = np.array(vectors, np.float32)
    rows, values, turned = whiten_by_eigenvectors(single)
    assert len(got) == len(vectors) * 16
    by_key = {(r["vec_id"], r["component"]): r for r in got}
    steps = np.floor(64 * single.astype(float)).astype(np.int64) + 1_000_000
    centred = (len(rows) * steps - rows.sum(axis=0)) / len(rows)
    expected = centred @ turned[:, :16] / np.sqrt(values[:16])
    white = np.array([[by_key[i, c]["whitened"] for c in range(1, 17)] for i in range(len(vectors))])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white - signs * expected).max() < 1e-9
    for i, deviation in enumerate(((len(rows) * steps - rows.sum(axis=0)) ** 2).sum(axis=1)):
        assert by_key[i, 1]["deviation"] == deviation and by_key[i, 1]["n"] == len(rows)
    assert [by_key[0, c]["explained"] for c in range(1, 17)] == pytest.approx(values[:16] / values.sum(), rel=1e-9)
    assert got[0]["identity_error"] < 1e-9


def test_small_components_beside_large_ones_are_exact(spark, tmp_path):
    """A direction a hundred million times narrower than the widest is lost by a plain covariance."""
    rng = np.random.default_rng(8)
    wide, narrow = rng.integers(-(10**9), 10**9, 300), rng.integers(-9, 10, 300)
    rows = np.stack([wide, wide + narrow, rng.integers(-99, 99, 300)], axis=1)
    spark.createDataFrame([(list(map(int, r)),) for r in rows], "steps array<long>").write.parquet(str(tmp_path / "rows"))
    fit = whitening.fit_whitening(spark.read.parquet(str(tmp_path / "rows")))
    centred = (300 * rows - rows.sum(axis=0)) / 300
    assert np.sqrt(fit.variances) == pytest.approx(np.linalg.svd(centred)[1] / np.sqrt(300), rel=1e-6)
    assert fit.identity_error < 1e-6


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 3.0])], "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten_embeddings(table).collect()}
    assert len(got) == 6 and got[1, 1]["explained"] == pytest.approx(1) and abs(got[1, 1]["whitened"]) == pytest.approx(1)
    assert got[1, 2]["whitened"] is None
    same = whitening.whiten_embeddings(table.where("vec_id IS NOT NULL")).collect()
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same} == {(1, 0, None, None)}
    assert whitening.whiten_embeddings(table.limit(0)).collect() == []


def near(a, b):
    """One edit apart, by trying all places."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def group_by_comparing_all(rows, least_letters=6, least_count=5):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    around = {w: [o for o in words if near(w, o)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best is not None and words[best] >= 5 * words[w] else None
    expected = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, words[w], len(around[w]), words.get(form[w])))
    return expected


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choice("abcdé") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    stems += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababababab", "abababab", "Straßen", "ÉTOILES", "étoiles"]
    weight, words = [], []
    for stem in stems:
        chain = stem
        for share in (700, 60, 8):
            words.append(chain)
            weight.append(share * rng.uniform(0.5, 1.5))
            at, letter = rng.randrange(len(chain)), rng.choice("abcdé")
            chain = rng.choice([chain[:at] + chain[at + 1 :], chain[:at] + letter + chain[at:], chain[:at] + letter + chain[at + 1 :]])
    rows = [(i, "-".join(rng.choices(words, weight, k=400))) for i in range(300)]
    rows += [(None, "Aaaaaa " * 9), (1000, None), (1001, ""), (1002, "12 漢字 !"), (1003, "x" * 200_000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(1)).repartition(6)
    got = spelling_variants.group_spellings(docs)
    expected = group_by_comparing_all(rows)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert sum(form is not None for _, form, *_ in expected) > 50
    assert any(form and form != root for _, form, root, *_ in expected)


def test_no_documents_have_no_spellings(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_keys_of_words_are_never_broadcast(spark, workdir):
    spark.createDataFrame([("letter", 9), ("lettre", 5), ("lettér", 5)], "word string, n long").write.parquet(f"{workdir}/words")
    near = spelling_variants.near_words(spark.read.parquet(f"{workdir}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r["word"], r["other"]) for r in near.collect()} == {("letter", "lettér"), ("lettér", "letter")}
