"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import (
    byte_bpe, context_tree, decontamination, html_text, language_id, lm_scoring, personal_data, quality_rules,
    repeated_passages, simhash_dedup, suffix_array, toxicity,
)
from pricetrail.llm.texts import unpack_numbers

SCHEMA = "doc_id long, text string, lang string, score double, held_out string"


def _words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random words, copies, a shared passage, and odd texts; all made up for the test."""
    rng = random.Random(4)
    base = [_words(rng, rng.randint(5, 120)) for _ in range(40)]
    passage = _words(rng, 60)
    shared = [f"{_words(rng, 20)} {passage} {_words(rng, 20)}" for _ in range(3)]
    return [*base, base[0], base[0], *shared, None, "", " \n\t", "a", "é漢\x00 🙂", "ab " * 300, _words(rng, 20_000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Two columns carry the names of results, one id is null and one row is there twice."""
    rows = [(i, t, "xy"[i % 2], 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), rows[3]], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def stored(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "table")
    documents.write.parquet(path)
    return spark.read.parquet(path)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_forward_backward_equals_passing_word_by_word():
    rng = np.random.default_rng(1)
    evidence, transitions, ends = rng.normal(size=(300, 3)), rng.normal(size=(3, 3)), np.array([0, 0, 1, 200, 200, 300])
    got = language_id.word_marginals(evidence, ends, transitions)
    for a, b in zip(ends, ends[1:]):
        ahead, forward = np.full(3, 1 / 3), []
        for e in evidence[a:b]:
            ahead = (ahead @ np.exp(transitions)) * np.exp(e)
            ahead /= ahead.sum()
            forward.append(ahead)
        behind = np.ones(3)
        for t in range(b - 1, a - 1, -1):
            both = forward[t - a] * behind
            assert np.allclose(got[t], both / both.sum())
            behind = np.exp(transitions) @ (np.exp(evidence[t]) * behind)
            behind /= behind.sum()


def test_languages_of_held_out_texts_and_of_mixed_words():
    rng = random.Random(2)
    letters = {"xx": "abcdeo", "yy": "mnprsu"}
    sample = [(_words(rng, 60, letters[k]).encode(), k) for k in ("xx", "yy") for _ in range(40)]
    model = language_id.train(*map(list, zip(*sample)), sequences=300)
    held_out = [(_words(rng, 9, letters[k]).encode(), k) for k in ("xx", "yy") for _ in range(20)]
    assert model.label([t for t, _ in held_out])[0] == [k for _, k in held_out]
    mixed = f"{_words(rng, 30, letters['xx'])} {_words(rng, 10, letters['yy'])}".encode()
    (name,), (share,) = model.label([mixed])
    assert name == "xx" and 0.6 < share < 0.9
    assert model.label([b"", b"12 !"])[0] == ["und", "und"]


def test_context_tree_predicts_a_distribution_and_learns():
    grams, _ = context_tree.text_grams([b"abracadabra " * 50], 3)
    tree = context_tree.ContextTree({3: np.unique(grams, return_counts=True)}, 3)
    for context in (grams[5], grams[100], np.uint64(0x11223300)):
        every = (context >> np.uint64(8) << np.uint64(8)) + np.arange(256, dtype=np.uint64)
        assert np.isclose((10 ** tree.log10_probability(every)).sum(), 1, atol=1e-5)
    seen, _ = context_tree.text_grams([b"abracadabra abracadabra"], 3)
    assert tree.log10_probability(seen)[:-1].mean() > -0.2  # all but the end, which is new here


def test_scores_use_every_gram_of_a_large_corpus(spark, monkeypatch):
    """More distinct grams than are broadcast. The random letters are made up for the test."""
    monkeypatch.setattr(lm_scoring, "HOT_GRAMS", 1_000_000, raising=False)
    letters = np.random.default_rng(3).integers(97, 123, (25, 100_000), dtype=np.uint8)
    rows = [(i, t.tobytes().decode()) for i, t in enumerate(letters)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).checkpoint()
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(documents).collect()}
    training = [t.encode() for i, t in rows if not got[i]["held_out"]]
    grams, _ = context_tree.text_grams(training, lm_scoring.DEPTH)
    tree = context_tree.ContextTree({lm_scoring.DEPTH: np.unique(grams, return_counts=True)}, lm_scoring.DEPTH)
    for i, text in rows[:12]:
        coded, _ = context_tree.text_grams([text.encode()], lm_scoring.DEPTH)
        assert np.isclose(got[i]["score"], tree.log10_probability(coded).sum(), rtol=1e-6)
        assert np.isclose(got[i]["bits_per_byte"], -got[i]["score"] / np.log10(2) / len(coded))


def test_a_branch_is_merged_while_it_is_read(monkeypatch):
    """The counts that made-up tasks send for two branches, merged often or only at their ends."""
    rng = np.random.default_rng(6)
    packed = [(b, (rng.integers(0, 400, 300, dtype=np.uint64) << np.uint64(25) | np.uint64(b << 9)), rng.integers(1, 9, 300)) for b in (5, 7) for _ in range(40)]
    columns = [pa.array([b for b, *_ in packed]), *(pa.array([x[k].tobytes() for x in packed], pa.binary()) for k in (1, 2))]
    batch = pa.record_batch(columns, names=["branch", "grams", "counts"])
    late, = lm_scoring._gather_branches([batch])
    monkeypatch.setattr(lm_scoring, "_MERGE_AT", 500)
    merges, merged = [], lm_scoring._merged
    monkeypatch.setattr(lm_scoring, "_merged", lambda *x: merges.append(len(x[0][0])) or merged(*x))
    early, = lm_scoring._gather_branches([batch])
    assert early.equals(late) and len(merges) > 5 and max(merges) < 300 * 40


def test_word_baseline_equals_direct_counting(documents):
    rows = documents.select("doc_id", "text", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0).alias("out")).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = {}
    for r in rows:
        for t in [] if r["out"] else tokens(r["text"]):
            counts[t] = counts.get(t, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    log = lambda t: np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1)))
    expected = sorted((repr(r["doc_id"]), len(tokens(r["text"])), sum(t in counts for t in tokens(r["text"])), round(sum(map(log, tokens(r["text"]))), 4)) for r in rows)
    got = lm_scoring.score_documents(documents).collect()
    assert sorted((repr(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == expected
    assert {r["train_tokens"] for r in got} == {total}


def test_page_text_leaves_out_page_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><nav><a href=x>Home</a></nav>
    <div id="cookie-notice">We use cookies to make this page work as you would expect it to.</div>
    <article><h1>Fish &amp; more</h1><p>One <b>bold</b>\n word.<br>Next<p>Short.<script>var t = "</p>";</script>
    <section class="comments"><p>I wrote this long comment about the article that I read here.</p></section></article>
    <form><label>Name</label></form><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Fish & more\n\nOne bold word. Next\n\nShort."
    assert html_text.main_text("") == "" and html_text.main_text("<p") == ""


@pytest.mark.parametrize("unread", [
    '<svg class="i"/>', "<math />", "<button>", "<select>", "<button-group>", "<title-bar>", "<svg><svg>x</svg>y</svg>", "<select><option>x</select>",
])
def test_unread_elements_end_where_they_end(unread):
    page = f"<article><p>First words.</p>{unread}<p>Second words.</p><button>Go</button><p>Third words.</p></article>"
    assert html_text.main_text(page) == "First words.\n\nSecond words.\n\nThird words."
    assert html_text.main_text("<article>Kept.<script>var cut = 1; <p>no text") == "Kept."


@pytest.mark.parametrize("wrapper", [
    'div class="content has-sidebar"', 'div class="post no-comments"', "form id=aspnetForm", 'div class="widget"', 'section class="post share"',
])
def test_long_text_in_a_wrapper_is_kept(wrapper):
    long = [" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two", "three")]
    page = f"<nav><a href=x>Home</a></nav><{wrapper}>{''.join(f'<p>{t}</p>' for t in long)}<ul><li><a href=x>Link</a><li><a href=y>Link</a></ul></{wrapper.split()[0]}>"
    for kind in ("comments", "site-footer", "comment-list", "cookieNotice"):
        assert html_text.main_text(f'{page}<div class="{kind}"><p>{long[0]}</p></div>') == "\n\n".join(long)


def test_contained_items_equal_exhaustive_search(spark, documents, texts):
    whole = [t for t in texts[:40] if len(t.split()) > 30]
    items = [*(" ".join(t.split()[5:28]) for t in whole), "ab ab", " ".join(whole[0].split()[3:6]), None, "", "never seen words stand in here"]
    got = decontamination.find_contained_items(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    shingles = lambda t: set(decontamination.shingle_hashes((t or "").encode()).tolist())
    every = lambda t: set().union(*(decontamination.shingle_hashes((t or "").encode(), n).tolist() for n in range(1, 6)))
    held = {(r["doc_id"], r["text"]): every(r["text"]) for r in documents.select("doc_id", "text").collect()}
    wanted = [(i, shingles(t)) for i, t in enumerate(items)]
    expected = {(d, i) for (d, _), have in held.items() for i, want in wanted if want and len(want & have) >= 0.8 * len(want)}
    assert len(expected) > len(whole) + 1 and {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected


def test_quality_measures():
    text = b"one two three x one two three\nsame line\n\nsame line\n#5% a|b"
    n_words, chars, symbols, lines, repeats, failed, _, kept = (x[0] for x in quality_rules.train([], []).judge([text, b""]))
    assert (n_words, symbols, lines, repeats, failed, kept) == (13, 3, 1, 6, True, False)
    assert chars == sum(map(len, text.decode().split()))


def test_personal_data_spans_and_masks():
    # Made-up addresses and numbers, the card and account with valid check digits.
    text = "mail a.b@c.example.com ip 10.0.0.1 not 999.1.1.1 card 4111 1111 1111 1111 tel +44 20 7946 0958 iban GB82 WEST 1234 5698 7654 32"
    kinds = [s.kind for s in personal_data.find_personal_data(text)]
    assert kinds == ["email", "ip", "card", "phone", "iban"]
    assert personal_data.mask("x a@b.co y") == "x [EMAIL] y"
    assert personal_data.find_personal_data("4111 1111 1111 1112 @ a@b") == []


def test_every_bank_account_in_a_row_is_found():
    # Example accounts with valid check digits, in made-up surroundings.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    assert personal_data.mask(f"{german} {british} {german}") == "[IBAN] [IBAN] [IBAN]"
    for before in ("ID42", "NR10 AB12", "XX00"):
        assert personal_data.mask(f"{before} {german} PAID") == f"{before} [IBAN] PAID"


def test_misspelled_terms_and_quotation():
    lexicon = toxicity.FuzzyLexicon(["badword", "rude"])
    assert [lexicon.find(w) for w in ("badword", "badwords", "bdword", "badwxrd", "rude", "rud", "good")] == [(0, 0), (0, 0), (0, 1), (0, 1), (1, 0), None, None]
    assert toxicity.context_factor('she wrote "badword" here'.split(), 2) < toxicity.context_factor("what a badword here".split(), 2)


def test_toxicity_of_held_out_texts():
    rng = random.Random(3)
    make = lambda bad: (_words(rng, 30) + (" zzbadword " if bad else " ") + _words(rng, 30)).encode()
    labels = [i % 4 == 0 for i in range(200)]
    model = toxicity.train([make(b) for b in labels], list(map(int, labels)))
    assert ((model.score([make(b) for b in labels])[0] >= 0.5) == labels).mean() > 0.97


def test_every_telling_term_is_learned():
    """Made-up terms, far more than a short list would hold."""
    terms = [f"{a}{b}{c}zzterm" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    texts = [" ".join(terms[i::8]).encode() for i in range(8) for _ in range(4)] + [b"plain words only"] * 64
    assert toxicity.learn_stems(texts, np.repeat([1, 0], [32, 64])) == sorted(terms)


def test_a_large_family_of_near_copies_is_split(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 62, 3, dtype=np.uint64)
    family = np.unique(np.concatenate([s ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) for s in seeds]))
    prints = spark.createDataFrame([(int(x),) for x in family.view(np.int64)], "fingerprint long")
    labels = np.arange(len(family))
    i, j = np.triu_indices(len(family), 1)
    near = np.bitwise_count(family[i] ^ family[j]) <= 4
    simhash_dedup.merge_labels(labels, i[near], j[near])
    expected = {frozenset(family[labels == k].view(np.int64).tolist()) for k in set(labels.tolist())}
    for hot_rows in (40, 1 << 16):
        # HOT_TIMES the average would hold them all, so the number of fingerprints is given as few.
        links = simhash_dedup.link_fingerprints(prints, 1, hot_rows=hot_rows)
        found = {}
        for r in simhash_dedup.component_labels(links).collect():
            found.setdefault(r["label"], set()).add(r["node"])
        alone = set(family.view(np.int64).tolist()) - {n for c in found.values() for n in c}
        assert {*map(frozenset, found.values()), *(frozenset([n]) for n in alone)} == expected


def test_close_fingerprints_equal_all_pairs():
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64) for _ in range(60)]
    prints = np.unique(np.concatenate([seeds, *(seeds ^ a ^ b for a, b in zip(flips, flips[7:]))]))
    i, j = np.triu_indices(len(prints), 1)
    near = np.bitwise_count(prints[i] ^ prints[j]) <= 4
    found = set()
    for shift, width in simhash_dedup._pieces(5):
        turn = np.uint64((64 - shift - width) % 64)
        turned = prints << turn | (prints >> (np.uint64(64) - turn) if turn else np.uint64(0))
        order = np.argsort(turned)
        for a, b in simhash_dedup.close_pairs(turned[order], width, 4):
            found |= {tuple(sorted(p)) for p in zip(order[a].tolist(), order[b].tolist())}
    assert found == set(zip(i[near].tolist(), j[near].tolist()))


def test_near_duplicate_groups(documents, texts):
    groups = {r["doc_id"]: r["component_id"] for r in simhash_dedup.find_near_duplicates(documents).collect()}
    assert groups[40] == groups[41] == groups[0] == 0
    empty = [i for i, t in enumerate(texts) if not (t or "").strip()]
    assert {groups[i] for i in empty} == {empty[0]}
    kept = simhash_dedup.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(groups.values()))


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(5)
    for _ in range(150):
        text = np.append(rng.integers(1, rng.integers(2, 5), int(rng.integers(1, 80))), 0).astype(np.uint8)
        whole = text.tobytes()
        assert suffix_array.suffix_order(text, 1000).tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])


def _assert_repeats_removed(stored):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in stored.collect()]
    width, counts = repeated_passages.WIDTH, {}
    for _, t in rows:
        for i in range(len(t) - width + 1):
            counts[t[i : i + width]] = counts.get(t[i : i + width], 0) + 1
    expected = []
    for doc_id, t in rows:
        cut = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - width + 1):
            if counts[t[i : i + width]] > 1:
                cut[i : i + width] = True
        kept = bytes(b for b, c in zip(t, cut) if not c)
        expected.append((doc_id, len(t), int(cut.sum()), int((cut[1:] & ~cut[:-1]).sum() + cut[0]), hashlib.sha256(kept).hexdigest()))
    assert any(e[2] for e in expected)
    got = repeated_passages.remove_repeated_passages(stored)
    assert _rows(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=repr)


def test_repeated_passages_equal_exhaustive_search(stored):
    _assert_repeats_removed(stored)


def test_a_line_in_very_many_texts_does_not_fill_one_shard(spark, tmp_path, monkeypatch):
    """The line and its surroundings are made up for the test; some surroundings are copied in part."""
    rng = random.Random(8)
    line = _words(rng, 50)[:190]
    texts = [f"{_words(rng, 50)} {line} {_words(rng, 50)}" for _ in range(800)]
    texts += [t[i : i + 500] + _words(rng, 30) for i, t in enumerate(texts[:60])]
    path, mark, most = str(tmp_path / "table"), repeated_passages._mark, 120_000
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)

    def mark_small_shards(batches):
        sizes = {}
        for batch in batches:
            for shard, lengths in zip(batch["shard"].to_pylist(), batch["lengths"].to_pylist()):
                sizes[shard] = sizes.get(shard, 0) + int(unpack_numbers(lengths).sum())
            assert max(sizes.values()) < most
            yield from mark([batch])

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "_mark", mark_small_shards)
    _assert_repeats_removed(spark.read.parquet(path))


def test_few_other_names_pass_the_filter(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FILTER_BITS", 20)
    rng = np.random.default_rng(3)
    names, others = (repeated_passages.named_runs([rng.bytes(700_000)], repeated_passages.PROBE)[3] for _ in range(2))
    rows = spark.createDataFrame([(n, 1) for n in names.view(np.int64).tolist()], "name long, n long")
    bits, total = repeated_passages._name_filter(rows, "n")
    assert total == len(names) > 10_000
    assert repeated_passages._passes(names, bits).all()
    assert repeated_passages._passes(others, bits).mean() < 0.05


def test_only_runs_that_may_repeat_are_searched(spark):
    columns = "name long, digest long, copies long, n long, length long"
    rows = [(1, 1, 1, 1, 210), (2, 1, 1, 2, 220), (3, 1, 1, 1, 230), (3, 2, 2, 2, 240), (4, 1, 2, 2, 250), (5, 1, 1, 1, 260), (5, 2, 1, 1, 270)]
    searched = repeated_passages.searched_names(spark.createDataFrame(rows, columns))
    assert _rows(searched, "name", "length") == [(2, 220), (3, 470), (5, 530)]


def test_token_ids_equal_the_library_and_decode_to_the_text(stored):
    encode = byte_bpe.word_encoder(byte_bpe.read_ranks(byte_bpe.default_vocabulary()))
    expected = sorted(((r["doc_id"], encode(r["text"] or ""), r["text"] or "") for r in stored.collect()), key=repr)
    assert _rows(byte_bpe.encode_documents(stored, byte_bpe.default_vocabulary(), with_text=True), "doc_id", "ids", "text") == expected


def test_empty_tables(spark, documents, tmp_path):
    path = os.path.join(str(tmp_path), "empty")
    documents.limit(0).write.parquet(path)
    none = spark.read.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        language_id.identify_languages(none), lm_scoring.score_documents(none), quality_rules.filter_quality(none, labels),
        toxicity.score_toxicity(none, labels), personal_data.report_personal_data(none), simhash_dedup.find_near_duplicates(none),
        decontamination.find_contained_items(none, items), repeated_passages.remove_repeated_passages(none),
        byte_bpe.encode_documents(none, byte_bpe.default_vocabulary()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
