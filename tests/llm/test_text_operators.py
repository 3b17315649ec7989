"""Operators on training text against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caremap.llm import language_model, mixing, quality, repeated_text, similar_sets, topk, toxicity, urls, warc
from caremap.session import scratch_path

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, rank int"


def made_up_documents(seed: int, n: int = 160) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, nulls and very short ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioubcdlmnrsté") for _ in range(rng.randrange(1, 8)))
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two three", "One two  three", "x " * 400, "é" * 300]
    passage = " ".join(word() for _ in range(40))
    while len(texts) < n:
        kind = rng.random()
        words = [word() for _ in range(rng.randrange(1, 120))]
        if kind < 0.15:
            texts.append(rng.choice(texts))
        elif kind < 0.55:
            words = (rng.choice(texts) or "a").split(" ")
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(words) + (passage if kind < 0.7 else ""))
    return [(k, t, rng.choice([None, "a", "b", "é"]), "clash", 1) for k, t in enumerate(texts)]


def test_similarity_join_matches_all_pairs(spark):
    rows = made_up_documents(1)
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    smallest = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {d: (len(s), smallest[d]) for d, s in sets.items()}


def test_large_regions_are_solved_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "MAX_CELL", 400)
    monkeypatch.setattr(similar_sets, "N_COMMON", 2)
    rng = random.Random(8)
    # Invented texts: near copies of one text, and a chain where only neighbours are similar.
    texts = [" ".join(f"w{k}" if k not in changed else f"x{rng.random()}" for k in range(60)) for changed in ({rng.randrange(60), rng.randrange(60)} for _ in range(60))]
    texts += [" ".join(f"c{k}" for k in range(at, at + 44)) for at in range(0, 300, 5)]
    words = [t.split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]
    labels = list(range(len(sets)))
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)] for a in sets]
    for _ in sets:
        labels = [min(labels[j] for j in row) for row in near]
    sizes = []
    solve = similar_sets._solve

    def watched(texts, placed):
        sizes.extend(r["count"] for r in placed.groupBy("component", "cell", "part").count().collect())
        return solve(texts, placed)

    monkeypatch.setattr(similar_sets, "_solve", watched)
    got = similar_sets.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [c for _, c in sorted((r.doc_id, r.component_id) for r in got)] == labels
    assert max(sizes) < 45


def test_regions_link_across_cells():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([np.arange(60), rng.integers(100, 130, 12)])).astype(np.uint64) for _ in range(50)]
    sets += [np.arange(k, k + 40, dtype=np.uint64) for k in range(1000, 1060, 4)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    labels = list(range(len(sets)))
    for _ in labels:
        labels = [min(labels[j] for j in range(len(sets)) if near(sets[i], sets[j])) for i in range(len(sets))]
    assert similar_sets.Region(sets).components().tolist() == labels


def test_longest_previous_factors_match_a_plain_search():
    rng = np.random.default_rng(5)
    for alphabet, n, most in ((2, 300, 12), (3, 200, 7), (1, 50, 12), (26, 200, 20), (2, 12, 12)):
        data = rng.integers(97, 97 + alphabet, n).astype(np.uint8).tobytes() * (1 + (alphabet == 26))
        starts = range(len(data) - most + 1)
        common = lambda a, b: next((k for k in range(most) if data[a + k] != data[b + k]), most)
        expected = [max((common(a, b) for b in range(a)), default=0) for a in starts]
        assert repeated_text.longest_previous_factors(np.frombuffer(data, dtype=np.uint8), np.array(starts), most).tolist() == expected


@pytest.mark.parametrize("min_bytes, common_blocks", [(7, 100), (100, 100), (7, 2), (100, 2)])
def test_repeats_match_brute_force(spark, monkeypatch, min_bytes, common_blocks):
    monkeypatch.setattr(repeated_text, "COMMON_BLOCKS", common_blocks)
    rows = made_up_documents(2, 120)
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - min_bytes + 1):
            string = data[k : k + min_bytes]
            if string in seen:
                covered[k : k + min_bytes] = b"\1" * min_bytes
            seen.add(string)
        expected[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA), min_bytes).collect()
    assert {r.doc_id: bytes(r.repeats.kept) for r in got} == expected


def test_common_passage_stays_in_the_first_document_and_its_repeated_row(spark):
    passage = " ".join(f"made-up{k}" for k in range(30))
    rows = [(1, f"first {passage}")] * 2 + [(k, f"own{k} {passage}") for k in range(2, 400)]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id, bytes(r.repeats.kept).decode()) for r in got)
    assert kept[:2] == [(1, f"first {passage}")] * 2
    assert [k for k, _ in kept[2:]] == list(range(2, 400))
    assert all(text.startswith("own") and "made-up" not in text for _, text in kept[2:])


def test_edges_of_a_common_passage_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON_BLOCKS", 4)
    passage = " ".join(f"made-up{k}" for k in range(30))
    rows = [(k, f"{hashlib.sha256(b'%d' % k).hexdigest() * 2}{passage}{hashlib.md5(b'%d' % k).hexdigest() * 4}") for k in range(400)]
    sent, pack = [], repeated_text._repeated_ranges

    def watched(candidates, common, *sizes):
        sent.append(len(common))
        return pack(candidates, common, *sizes)

    monkeypatch.setattr(repeated_text, "_repeated_ranges", watched)
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert sent[0] > 0
    kept = {r.doc_id: bytes(r.repeats.kept).decode() for r in got}
    assert kept[0] == rows[0][1] and all("made-up5" not in kept[k] for k in range(1, 400))


def test_word_baseline_and_order_of_scores(spark):
    rows = made_up_documents(4)
    documents = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in language_model.score_documents(documents, F.col("doc_id") % 3 != 0).collect()}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {d: [*WORD.findall((t or "").translate(fold)), "\n"] for d, t, *_ in rows}
    counts = Counter(w for d, words in tokens.items() if d % 3 for w in words)
    total = sum(counts.values())
    for d, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[d].base_score == pytest.approx(base)
        assert got[d].score < 0


def test_trie_predictions_sum_to_one():
    data = np.frombuffer(b"abracadabra abracadabra", dtype=np.uint8)
    trie = language_model.Trie(*np.unique(language_model.byte_contexts(data, np.array([0, len(data)]))[0], return_counts=True))
    for context in (b"abra", b"dabr", b"zzzz"):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert (10 ** trie.log10(keys)).sum() == pytest.approx(1, abs=1e-5)


def test_rare_contexts_count_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_NODES", 40)
    rows = [(d, t) for d, t, *_ in made_up_documents(5, 60)] + [(900, "Ωμέγα 漢字かな"), (901, "μέγα 漢字 zq")]
    framed = {d: b"\xfe" * 4 + (t or "").encode() + b"\xff" for d, t in rows}
    followers = {}
    for d, text in framed.items():
        for at in range(4, len(text)) if d % 4 else ():
            for order in range(5):
                followers.setdefault(text[at - order : at], Counter())[text[at]] += 1

    def log10(context, byte):
        total, ruled_out = 0.0, set()
        for start in range(5):
            left = {b: n for b, n in followers.get(context[start:], {}).items() if b not in ruled_out}
            if left:
                total += math.log10(left.get(byte, len(left)) / (sum(left.values()) + len(left)))
            if byte in left:
                return total
            ruled_out |= left.keys()
        return total - math.log10(max(1, 256 - len(ruled_out)))

    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.score) for r in language_model.score_documents(frame, F.col("doc_id") % 4 != 0).collect())
    expected = sorted((d, sum(log10(framed[d][at - 4 : at], framed[d][at]) for at in range(4, len(framed[d])))) for d, _ in rows)
    assert [d for d, _ in got] == [d for d, _ in expected]
    assert [s for _, s in got] == pytest.approx([s for _, s in expected])


def test_top_products_match_sorting(spark):
    rng = np.random.default_rng(7)
    vectors = [(int(i), [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)] + [(900, None), (901, []), (902, [1, 2])]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_products(frame, F.col("vec_id") % 20 == 0, 5, block_rows=70).collect()}
    expected = set()
    for q, v in vectors[:300:20]:
        scores = sorted(((-int(np.dot(v, w)), i) for i, w in vectors[:300] if i != q))[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert got == expected


def test_bad_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, None)]
    got = spark.createDataFrame(rows, "vec_id long, v array<float>").select(topk.scaled(F.col("v")).alias("s")).collect()
    assert [r.s for r in got] == [[32, -1], None, None, None, None]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/é b", "same"), (1, None, "same"), (2, "http://b", None), (5, "http://c", ""), (4, "http://d", "<p>\r\n\r\n</p>" * 9000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(frame, scratch_path(spark, "test-warc"), archive_bytes=100)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    for i, _, html in pages:
        assert got[i].payload_bytes == len((html or "").encode()) and got[i].payload_digest == warc.payload_digest((html or "").encode())
    assert bytes(got[4].payload).decode() == pages[4][2]


def test_damaged_records_are_noticed():
    record = warc.format_record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record.replace(b"payload", b"paxload"), record[:-5], b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_quality_figures_match_plain_counts(spark):
    phrase = "a b c d e f g h i"
    texts = [None, "", "word", f"{phrase} x {phrase} y", "l one.\nl one.\n \nl two.", "Menu | Home | News\n" * 9, "This is a plain sentence of text.\n" + "Every line here is fine. " * 12]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for d, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[d].n_words, got[d].word_chars, got[d].n_repeat_words, got[d].n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    assert not got[5].kept and "Menu" not in got[5].clean_text


def test_mix_reaches_targets(spark):
    rng = random.Random(9)
    rows = [(k, s, rng.randrange(0, 60)) for k, s in enumerate(["a"] * 3000 + ["b"] * 900 + [None] * 500 + ["é"] * 4)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 2).all()
    by_source = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert by_source.target.sum() == pytest.approx(1.5 * by_source.source_size.sum())
    assert ((by_source.taken - by_source.target).abs() <= 30).all()


def test_copies_follow_the_chances_of_each_length(spark):
    """The mean over documents and seeds equals c * sqrt(words), at most 2, with c found by halving."""
    sizes = {"a": [4] * 160 + [25] * 160 + [100] * 160, "b": [9] * 240 + [400] * 12, "c": [16, 64] * 80}
    rows = [(k, s, n) for k, (s, n) in enumerate((s, n) for s, group in sizes.items() for n in group)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long").cache()
    runs = [mixing.mix_sources(frame, seed=seed).select("source", "size", "target", "copies").toPandas() for seed in range(3)]
    for source, group in sizes.items():
        low, high, target = 0.0, 10.0, runs[0][runs[0].source == source].target.iloc[0]
        for _ in range(60):
            c = (low + high) / 2
            low, high = (c, high) if sum(n * min(2, c * n**0.5) for n in group) < target else (low, c)
        for n in set(group):
            got = np.mean([r[(r.source == source) & (r["size"] == n)].copies.mean() for r in runs])
            assert got == pytest.approx(min(2, c * n**0.5), abs=0.1)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(11)
    plain, bad = [f"w{k}" for k in range(300)], ["badword", "worseword"]  # stand-ins for insults
    rows = [(k, " ".join(rng.choices(plain, k=60) + (rng.sample(bad, 1) if k % 8 == 0 else []))) for k in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(1000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.where("doc_id >= 1000").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 8 == 0) for r in scored]) > 0.98


def test_longest_rule_wins_and_trees_learn(spark):
    rules = [urls.Rule("allow", "com"), urls.Rule("block", "x.com", "/en/"), urls.Rule("block", "bad.org")]
    cases = {"http://A.X.com/en/1": "x.com/en/", "http://notx.com/en/": "com/", "http://x.com/fr?/en/": "com/", "http://bad.org/q#f": "bad.org/", "http://bad.org": None, "x.com/en/": None}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*cases, None])], "page_id long, url string")
    got = {r.page_id: r for r in urls.filter_urls(pages, rules).collect()}
    assert [got[k].rule for k in range(7)] == [*cases.values(), None]
    assert (got[5].host, got[6].path) == ("", "")
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = urls.fit_trees(x[:1500], y[:1500])
    assert ((trees.probability(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.93


def test_block_rates_count_all_labelled_urls(spark):
    rows = [(f"http://h.site{k % 50}.org/{k}", f"h.site{k % 50}.org", int(k % 50 < 25)) for k in range(2000)]
    labelled = spark.createDataFrame(rows, "url string, host string, blocked int")
    rates = urls.suffix_rates(labelled)
    got = {r.suffix: r.rate for r in rates.collect()}
    assert got == pytest.approx({"org": 0.5} | {f"site{k}.org": (50 if k < 25 else 10) / 60 for k in range(50)})
    chance = urls.fit_url_model(labelled, rates, max_labelled=200)
    judged = urls.with_rates(labelled, rates).select("blocked", chance(*map(F.col, ("url", "host", "top_rate", "domain_rate"))).alias("p")).collect()
    assert all((r.p >= 0.5) == r.blocked for r in judged)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_sets.similar_documents(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert quality.judge_documents(none).count() == 0


def test_toxicity_learns_from_confirmed_examples_alone(spark):
    """Texts made up for the test: one in ten insults, and only half of those are known."""
    rng = random.Random(12)
    common, insults = [f"word{k}" for k in range(200)], [f"insult{k}" for k in range(12)]
    rows = [(k, " ".join(rng.choice(common) for _ in range(40)) + (" " + " ".join(rng.sample(insults, 4)) if k % 10 == 0 else "")) for k in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(0, 3000, 20)], "doc_id long, toxic int")
    scored = lambda model: {r.doc_id: r.s for r in documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    got = scored(toxicity.fit_toxicity(documents, labels))
    assert sum((s >= 0.5) == (k % 10 == 0) for k, s in got.items()) >= 2970
    assert max(scored(toxicity.fit_toxicity(documents, labels.limit(0))).values()) < 0.5


def test_prior_is_the_share_of_high_scores():
    rng = np.random.default_rng(1)
    toxic, other = rng.normal(4, 1, 500), np.concatenate([rng.normal(0, 1, 9000), rng.normal(4, 1, 1000)])
    assert toxicity.share_above(toxic, other) == pytest.approx(0.1, abs=0.02)


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(k, f"http://a/{k}", f"page {k}") for k in range(60)], "page_id long, url string, html string")
    folder = scratch_path(spark, "archives with spaces")
    archives = warc.write_archives(pages, folder, archive_bytes=200)
    records = warc.read_archives(archives)
    tasks = records.select(F.spark_partition_id().alias("task")).distinct().count()
    assert archives.count() > 20 and tasks > 10 and records.count() == 60
