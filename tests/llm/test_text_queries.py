"""The text jobs over whole tables, odd rows included, against brute force or held-out labels."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pricetrail.llm import html_text, jobs
from pricetrail.session import table_path


@pytest.fixture(scope="module")
def root(spark, odd, tmp_path_factory):
    """The odd tables with made-up rows: no text, no letters, repeated lines, card-like numbers; columns are named like results."""
    root = str(tmp_path_factory.mktemp("texts"))
    documents = spark.read.parquet(table_path(odd, "documents"))
    texts = [None, "", "12 345 !", "one line\none line\n\none line", "4111 1111 1111 1111 and 4111 1111 1111 1112", "+44 (20) 7946-0958 +1 22 a@b.co 1.2.3.400 10.0.0.1",
             "a%b@c-d.e.f. " * 40, "Ünder the söme ROOF " * 60]
    rows = [(10**9 + i, t) for i, t in enumerate(texts)]
    added = spark.createDataFrame([*rows, rows[3], (None, "a row without an id")], "doc_id long, text string")
    both = documents.unionByName(added, allowMissingColumns=True).selectExpr("*", "'x' AS held_out", "1 AS score", "'y' AS kept")
    both.write.parquet(table_path(root, "documents"))
    os.symlink(table_path(odd, "labels"), table_path(root, "labels"))
    return root


@pytest.fixture(scope="module")
def documents(spark, root):
    return [(r["doc_id"], r["text"] or "", r["lang"]) for r in spark.read.parquet(table_path(root, "documents")).collect()]


def fold(doc_id, folds):
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_languages_of_held_out_documents(spark, root, documents):
    got = jobs.languages(spark, root).collect()
    assert sorted((repr(r["doc_id"]), r["held_out"]) for r in got) == sorted((repr(d), fold(d, 4) == 2) for d, *_ in documents)
    known = {d: lang for d, text, lang in documents if lang and re.search(r"[^\W\d_]{3}", text)}
    held_out = [r["lang_pred"] == known[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in known]
    assert len(held_out) > 100 and np.mean(held_out) > 0.95
    assert {r["lang_pred"] for r in got if r["doc_id"] in (10**9, 10**9 + 1, 10**9 + 2)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got)


def measures(text):
    found = words(text)
    windows, repeated = {}, set()
    for i in range(len(found) - 2):
        windows.setdefault(tuple(found[i : i + 3]), []).append(i)
    for starts in windows.values():
        if len(starts) > 1:
            repeated.update(i + k for i in starts for k in range(3))
    lines = [line for line in text.split("\n") if words(line)]
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_equal_brute_force(spark, root, documents):
    got = jobs.document_quality(spark, root).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted((repr(r["doc_id"]), *(r[c] for c in columns)) for r in got) == sorted((repr(d), *measures(t)) for d, t, _ in documents)
    assert not any(r["kept"] for r in got if r["base_failed"]) and any(r["kept"] for r in got)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark, root, documents):
    expected = []
    for d, text, _ in documents:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(KINDS.items()) for m in re.finditer(pattern, text) if valid(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected.append((repr(d), *(sum(s[3] == kind for s in spans) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest()))
    got = jobs.document_personal_data(spark, root).collect()
    assert sorted((repr(r["doc_id"]), *(r[f"n_{kind}"] for kind in KINDS), r["base_sha256"]) for r in got) == sorted(expected)


def test_toxicity_of_held_out_documents(spark, root, documents):
    got = jobs.document_toxicity(spark, root).collect()
    assert sorted((repr(r["doc_id"]), r["held_out"]) for r in got) == sorted((repr(d), fold(d, 5) == 0) for d, *_ in documents)
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(table_path(root, "labels")).where("toxic IS NOT NULL").collect()}
    held_out = [(r["predicted"], labels[r["doc_id"]]) for r in got if r["held_out"] and r["doc_id"] in labels]
    assert len(held_out) > 50 and np.mean([p == t for p, t in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)


def simhash(text):
    found = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_documents(spark, root, documents):
    prints = np.array([simhash(t) for _, t, _ in documents], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    groups = np.arange(len(prints))
    while not np.array_equal(groups, least := np.where(linked, groups[None, :], len(prints)).min(axis=1)):
        groups = least
    first = {g: min((d for (d, *_), own in zip(documents, groups) if own == g and d is not None), default=None) for g in set(groups.tolist())}
    expected = sorted((repr(d), f"{p:016x}", first[g]) for (d, *_), p, g in zip(documents, prints.tolist(), groups.tolist()))
    got = jobs.near_duplicates(spark, root).collect()
    assert sorted((repr(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in got) == expected


TEXT = "A paragraph of the made-up article with more than enough words to stand for itself in any page at all."


@pytest.mark.parametrize("inside, kept", [
    ('<p><a href="/a">First source</a> <a href="/b">Second source</a></p>', "First source Second source"),
    ('<ul><li><a href="/a">First source</a></li></ul>', "First source"),
    ('<a name=top><p>Another paragraph.</p>', "Another paragraph."),
    ('<p><a href="/a">Unfinished link<p>Another paragraph.</p>', "Unfinished link\n\nAnother paragraph."),
    ('<div class="ad-slot"><p>Buy this now.</p></div>', None),
    ('<div class="sponsored-content"><p>Buy this now, and buy it again.</p></div>', None),
    ('<div class="user-comments"><p>I have read this and I do not agree at all.</p></div>', None),
    ('<div class="social-share">Share this <a href="/x">there</a></div>', None),
    ('<form><label>Your name</label><input name=n></form>', None),
])
def test_what_belongs_to_an_article(inside, kept):
    for tag in ("article", "main"):
        page = f"<nav><a href=/>Home</a></nav><{tag}><p>{TEXT}</p>{inside}<p>{TEXT}</p></{tag}><footer>Imprint</footer>"
        assert html_text.main_text(page) == "\n\n".join([TEXT, kept, TEXT] if kept else [TEXT, TEXT])


def test_teasers_are_told_by_the_links_around_their_blocks():
    """Nothing in this page's markup names its parts."""
    teaser = '<div><a href="/x"><h3>Other news of today</h3><p>What else has happened.</p></a></div>'
    assert html_text.main_text(f"<div>{teaser * 3}</div><div><p>{TEXT}</p><p>{TEXT}</p></div><div>{teaser * 3}</div>") == f"{TEXT}\n\n{TEXT}"


def test_page_texts_keep_every_page(spark, odd):
    pages = spark.read.parquet(table_path(odd, "pages")).select("page_id", F.coalesce("html", F.lit("")).alias("html")).collect()
    got = jobs.page_texts(spark, odd).collect()
    assert sorted((repr(r["page_id"]), r["text"], r["n_chars"]) for r in got) == sorted(
        (repr(p["page_id"]), text := html_text.main_text(p["html"]), len(text)) for p in pages
    )
